"""Queries on message topics, with stored records in place of a broker."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.text import decode_utf8
from rillwork.jobs import topics as jobs
from rillwork.operators.offsets import audit_offsets
from rillwork.queries.inputs import (
    IS_TIMED_SQL,
    validate_lines_sql,
    run_job_on_table,
    table_path,
    window_end_sql,
    split_words_sql,
)
from rillwork.session import new_scratch_path
from rillwork.sources.tables import RECORDS_SCHEMA, read_parquet

# Regexes over hex-encoded UTF-8 that match valid sequences and the longest prefixes of truncated ones.
_UTF8_CONTINUATION = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION}|ED[89]."
_UTF8_FOUR_BYTE_PREFIX = f"F0[9AB].|F[123]{_UTF8_CONTINUATION}|F48."
_UTF8_VALID_SEQUENCE = f"[0-7].|(C[2-9A-F]|D.){_UTF8_CONTINUATION}|({_UTF8_THREE_BYTE_PREFIX}){_UTF8_CONTINUATION}|({_UTF8_FOUR_BYTE_PREFIX}){_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
_UTF8_INVALID_SEQUENCE = (
    f"({_UTF8_FOUR_BYTE_PREFIX})({_UTF8_CONTINUATION})?|{_UTF8_THREE_BYTE_PREFIX}|.."
)

DECODED_VALUE_SQL = f"""
    CASE WHEN msg_value IS NOT NULL THEN decode(unhex(coalesce(list_aggregate(list_transform(
        regexp_extract_all(hex(msg_value), '{_UTF8_VALID_SEQUENCE}|{_UTF8_INVALID_SEQUENCE}'),
        lambda c: CASE WHEN regexp_full_match(c, '{_UTF8_VALID_SEQUENCE}') THEN c ELSE 'EFBFBD' END), 'string_agg', ''), ''))) END"""


def _messages_sql(topic: str) -> str:
    distinct_sql = f"SELECT DISTINCT partition_no, msg_offset, msg_value FROM topic_messages WHERE topic = '{topic}'"
    return f"(SELECT partition_no, msg_offset, {DECODED_VALUE_SQL} AS line FROM ({distinct_sql}))"


def _run_consumer_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    topic: str,
    **options,
) -> DataFrame:
    records_path = table_path(data_dir, "topic_messages")
    return job(
        spark,
        new_scratch_path(spark, job.__name__),
        topic,
        records=records_path,
        **options,
    )


def consumed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated messages of the ``words`` topic, decoded as text."""
    return _run_consumer_job(jobs.consume_text, spark, data_dir, "words")


CONSUMED_MESSAGES_SQL = (
    f"SELECT partition_no, msg_offset, line AS message FROM {_messages_sql('words')}"
)


def published_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one producer record per text line."""
    return run_job_on_table(
        jobs.publish_lines,
        spark,
        data_dir,
        "text_lines",
        topic="lines_out",
        input_format="parquet",
    )


PUBLISHED_LINES_SQL = """
    SELECT line_id, 'lines_out' AS topic, NULL::BLOB AS msg_key, encode(line) AS msg_value FROM text_lines"""


def ingested_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages of the ``readings`` topic, deduplicated and parsed into typed columns."""
    return _run_consumer_job(jobs.ingest_readings, spark, data_dir, "readings")


INGESTED_READINGS_SQL = f"""
    SELECT partition_no, msg_offset, id, epoch_s, temperature
    FROM {validate_lines_sql(_messages_sql("readings"))} WHERE status = 'ok'"""


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consumed offset range and the redelivered and missing message counts per topic partition."""
    return audit_offsets(
        read_parquet(spark, table_path(data_dir, "topic_messages"), RECORDS_SCHEMA)
    )


PARTITION_OFFSETS_SQL = """
    SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        count(DISTINCT msg_offset) AS messages, count(*) - messages AS redelivered,
        last_offset - first_offset + 1 - messages AS missing,
        count(DISTINCT msg_offset) FILTER (msg_value IS NULL) AS null_values
    FROM topic_messages GROUP BY topic, partition_no"""


def relayed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest count published for each sensor and 10-minute window."""
    published_df = _run_consumer_job(
        jobs.relay_window_counts, spark, data_dir, "readings", to_topic="window_counts"
    )
    return published_df.select(
        "topic",
        decode_utf8("msg_key").alias("msg_key"),
        decode_utf8("msg_value").alias("message"),
    )


RELAYED_WINDOW_COUNTS_SQL = f"""
    SELECT 'window_counts' AS topic, id || ',' || ends AS msg_key, id || ',' || count(*) || ',' || ends AS message
    FROM (SELECT id, {window_end_sql(600)} AS ends FROM ({INGESTED_READINGS_SQL}) WHERE {IS_TIMED_SQL})
    GROUP BY id, ends"""


def topic_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the ``words`` topic."""
    return _run_consumer_job(jobs.total_words, spark, data_dir, "words")


TOPIC_WORD_TOTALS_SQL = f"""
    SELECT word, count(*) AS cnt
    FROM (SELECT unnest({split_words_sql("line")}) AS word FROM {_messages_sql("words")}) GROUP BY word"""
