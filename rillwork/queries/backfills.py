"""Batch backfills that run the streaming jobs' operators over stored lines and produce the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.operators.changelog import max_changelog, to_changelog, top_two_changelog
from rillwork.operators.ranking import top_k_values
from rillwork.operators.readings import with_event_time
from rillwork.operators.replay import filter_inserts
from rillwork.operators.scans import running, sums
from rillwork.operators.tumbling import aggregate_tumbling_windows
from rillwork.operators.watermarks import is_late, with_watermark
from rillwork.operators.words import count_tokens, compute_running_word_counts
from rillwork.plans.slices import SlicePlan
from rillwork.queries.inputs import (
    PARSED_SQL,
    TIMED_PARSED_SQL,
    UNFILLED_SQL,
    with_watermark_sql,
    max_changes_sql,
    materialize_parsed_readings,
    read_parsed_readings,
    split_tokens_sql,
    read_text_lines,
    table_path,
    top_two_changes_sql,
    window_end_sql,
)
from rillwork.queries.words import RUNNING_WORD_COUNT_SQL
from rillwork.sources.tables import read_parquet


def _load_in_arrival_order(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SlicePlan]:
    readings_df = materialize_parsed_readings(spark, data_dir)
    return readings_df, SlicePlan.plan(readings_df, ["id"], ["line_id"])


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the file word count to every line of the documents, including empty tokens."""
    documents_df = read_parquet(spark, table_path(data_dir, "documents"), "text STRING")
    return count_tokens(
        documents_df.select(F.explode(F.split("text", "\n")).alias("line"))
    )


DOCUMENT_PIECE_COUNTS_SQL = f"""
    SELECT word, count(*) AS cnt
    FROM (SELECT unnest({split_tokens_sql("line", " ")}) AS word
        FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM documents))
    GROUP BY word"""


def cumulative_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's running count at every occurrence."""
    return compute_running_word_counts(read_text_lines(spark, data_dir))


WORD_TOTALS_SO_FAR_SQL = RUNNING_WORD_COUNT_SQL


def highest_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's maximum temperature."""
    return (
        read_parsed_readings(spark, data_dir)
        .groupBy("id")
        .agg(F.max("temperature").alias("max_temp"))
    )


HIGHEST_TEMPERATURES_SQL = (
    f"SELECT id, max(temperature) AS max_temp FROM {PARSED_SQL} GROUP BY id"
)


def maximum_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each sensor's maximum, as deletes and inserts."""
    return max_changelog(
        *_load_in_arrival_order(spark, data_dir), "temperature", "max_temp"
    )


MAXIMUM_HISTORY_SQL = f"SELECT * FROM {max_changes_sql(PARSED_SQL, 'line_id')}"


def new_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every insert in the ``maximum_history`` changelog, not just the latest."""
    return filter_inserts(maximum_history(spark, data_dir))


NEW_MAXIMA_SQL = f"{MAXIMUM_HISTORY_SQL} WHERE is_add"


def count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each sensor's reading count. Any updating result can be converted this way."""
    readings_df, slices = _load_in_arrival_order(spark, data_dir)
    running_counts_df = running(
        readings_df.withColumn("cnt", F.lit(1).cast("bigint")), slices, sums("cnt")
    )
    return to_changelog(running_counts_df, slices, F.array(F.struct("cnt")))


COUNT_HISTORY_SQL = f"""
    WITH counted AS (SELECT line_id, id, row_number() OVER (PARTITION BY id ORDER BY line_id) AS cnt FROM {PARSED_SQL})
    SELECT line_id, 1 AS step, false AS is_add, id, cnt - 1 AS cnt FROM counted WHERE cnt > 1
    UNION ALL SELECT line_id, 1 + (cnt > 1)::INT, true, id, cnt FROM counted"""


def top_two_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's two highest temperatures, padded to exactly two rows."""
    ranked_df = top_k_values(
        read_parsed_readings(spark, data_dir), ["id"], "temperature"
    )
    return ranked_df.selectExpr("id", "temperature AS temp", "rank")


TWO_HIGHEST_SQL = f"""
    SELECT id, coalesce(best[rank], {UNFILLED_SQL}) AS temp, rank
    FROM (SELECT id, max(temperature, 2) AS best FROM {PARSED_SQL} GROUP BY id), (VALUES (1), (2)) AS ranks(rank)"""


def top_two_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each sensor's two highest temperatures, re-emitting both at every reading."""
    return top_two_changelog(
        *_load_in_arrival_order(spark, data_dir), "temperature", "temp"
    )


TOP_TWO_HISTORY_SQL = f"SELECT * FROM {top_two_changes_sql(PARSED_SQL, 'line_id')}"


def watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped reading's watermark on arrival (one-second delay) and whether it was late."""
    watermarked_df = with_watermark(
        with_event_time(materialize_parsed_readings(spark, data_dir)),
        "line_id",
        delay_s=1,
    )
    return watermarked_df.select(
        "line_id", "id", "ts", "watermark_s", is_late().alias("is_late")
    )


WATERMARKS_SQL = f"""
    SELECT line_id, id, ts, watermark_s, coalesce(epoch_s < watermark_s, false) AS is_late
    FROM {with_watermark_sql(TIMED_PARSED_SQL, "line_id")}"""


def lines_per_ten_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's valid lines per 10-minute tumbling window, including late ones."""
    readings_df = with_event_time(read_parsed_readings(spark, data_dir))
    counts_df = aggregate_tumbling_windows(
        readings_df, ["id"], "ts", "10 minutes", F.count("id").alias("cnt")
    )
    return counts_df.select("id", "cnt", "window_end")


LINES_PER_TEN_MINUTES_SQL = f"""
    SELECT id, count(id) AS cnt, to_timestamp({window_end_sql(600)}) AS window_end
    FROM {TIMED_PARSED_SQL} GROUP BY ALL"""


def lines_per_ten_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's valid lines per 10-second tumbling window, including late ones, using Spark SQL."""
    statement = """
        SELECT id, count(*) AS cnt, window.end AS window_end FROM {readings} GROUP BY id, window(ts, '10 seconds')"""
    return spark.sql(
        statement, readings=with_event_time(read_parsed_readings(spark, data_dir))
    )


LINES_PER_TEN_SECONDS_SQL = f"""
    SELECT id, count(*) AS cnt, to_timestamp({window_end_sql(10)}) AS window_end FROM {TIMED_PARSED_SQL} GROUP BY ALL"""
