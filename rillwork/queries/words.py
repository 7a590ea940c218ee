"""Word count and tokenisation queries on text lines and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.catalog import register_split_udtf
from rillwork.jobs import words as jobs
from rillwork.operators.lateral import join_lateral
from rillwork.operators.words import count_document_words, get_top_words
from rillwork.queries.inputs import (
    split_tokens_sql,
    run_job_on_table,
    split_rows_sql,
    read_text_lines,
    table_path,
    split_words_sql,
)
from rillwork.sources.tables import read_parquet

PUNCTUATION = "[ ,.!?]+"

OCCURRENCES_SQL = f"""(
    SELECT * EXCLUDE (words), generate_subscripts(words, 1)::INT AS pos, unnest(words) AS word
    FROM (SELECT * EXCLUDE (line), {split_words_sql("line")} AS words FROM text_lines))"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token after splitting on single spaces, including empty tokens."""
    return run_job_on_table(
        jobs.count_words, spark, data_dir, "text_lines", input_format="parquet"
    )


WORD_COUNT_SQL = f"""
    SELECT word, count(*) AS cnt
    FROM (SELECT unnest({split_tokens_sql('line', ' ')}) AS word FROM text_lines) GROUP BY word"""


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's running count at every occurrence in the stream."""
    return run_job_on_table(
        jobs.count_words_running, spark, data_dir, "text_lines", input_format="parquet"
    )


RUNNING_WORD_COUNT_SQL = f"""
    SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt
    FROM {OCCURRENCES_SQL}"""


def latest_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of word totals after the whole stream has been processed."""
    return run_job_on_table(
        jobs.keep_word_totals, spark, data_dir, "text_lines", input_format="parquet"
    )


LATEST_WORD_TOTALS_SQL = (
    f"SELECT word, count(*) AS cnt FROM {OCCURRENCES_SQL} GROUP BY word"
)


def window_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per 10-minute tumbling window on ``sent_at``."""
    return run_job_on_table(jobs.count_words_per_window, spark, data_dir, "text_lines")


WINDOW_WORD_COUNTS_SQL = f"""
    SELECT to_timestamp((floor(epoch_us(sent_at) / 600e6) + 1) * 600) AS window_end, word, count(*) AS cnt
    FROM {OCCURRENCES_SQL} WHERE sent_at IS NOT NULL GROUP BY ALL"""


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters, words that make up at least 0.1% of the stream, using a bounded-size sketch."""
    return run_job_on_table(
        jobs.find_frequent_words, spark, data_dir, "text_lines", input_format="parquet"
    )


def sender_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's two most frequent words."""
    return get_top_words(read_text_lines(spark, data_dir), ["sender"], 2)


SENDER_TOP_WORDS_SQL = f"""
    SELECT sender, row_number() OVER (PARTITION BY sender ORDER BY cnt DESC, word)::INT AS rank, word, cnt
    FROM (SELECT sender, word, count(*) AS cnt FROM {OCCURRENCES_SQL} GROUP BY ALL) QUALIFY rank <= 2"""


def documents_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's total count across the documents and its document frequency."""
    return count_document_words(
        read_parquet(spark, table_path(data_dir, "documents"), "text STRING")
    )


DOCUMENTS_WORD_COUNT_SQL = r"""
    SELECT word, count(*) AS cnt, count(DISTINCT doc_id) AS docs
    FROM (SELECT doc_id, unnest(string_split_regex(text, '[ \r\n]')) AS word FROM documents)
    WHERE word <> '' GROUP BY word"""


def line_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one row per token, splitting on runs of spaces and punctuation."""
    register_split_udtf(spark, "split_at_punctuation", PUNCTUATION)
    tokens_df = join_lateral(
        read_text_lines(spark, data_dir), "split_at_punctuation", "line"
    )
    return tokens_df.select("line_id", "pos", "word", "length")


LINE_PIECES_SQL = f"SELECT line_id, pos, word, length FROM {split_rows_sql('text_lines', 'line', PUNCTUATION)}"
