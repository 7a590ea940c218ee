"""Readers for the input tables in a data directory, and SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.operators.parsing import parse_lines
from rillwork.plans.joins import union_by_name
from rillwork.plans.lineage import materialize
from rillwork.session import new_scratch_path
from rillwork.sources.tables import (
    LINES_SCHEMA,
    READINGS_SCHEMA,
    SENT_LINES_SCHEMA,
    read_parquet,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def run_job_on_table(
    job: Callable[..., Any],
    spark: SparkSession,
    data_dir: str,
    table: str,
    /,
    **options,
) -> Any:
    """Run a job on an input table, writing its output to a new scratch directory."""
    return job(
        spark,
        table_path(data_dir, table),
        new_scratch_path(spark, job.__name__),
        **options,
    )


def union_with_labels(outputs: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Union the outputs, prepending a ``label_col`` column that holds each output's name."""
    return union_by_name(
        *[df.select(F.lit(name).alias(label_col), "*") for name, df in outputs.items()]
    )


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "sensor_readings"), READINGS_SCHEMA)


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "text_lines"), SENT_LINES_SCHEMA)


def read_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "sensor_lines"), LINES_SCHEMA)


def read_parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, id, epoch_s, temperature)`` for the valid sensor lines."""
    return parse_lines(read_sensor_lines(spark, data_dir).drop("file_name"))


def materialize_parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the parsed readings for operators that scan their input before processing it."""
    return materialize(read_parsed_readings(spark, data_dir), "readings")


UNFILLED_SQL = "'-1.7976931348623157E308'::DOUBLE"
IS_TIMED_SQL = "epoch_s BETWEEN 0 AND 4000000000"
MEASURED_SQL = (
    "(SELECT * FROM sensor_readings WHERE id IS NOT NULL AND isfinite(temperature))"
)
TIMED_SQL = f"(SELECT * FROM sensor_readings WHERE id IS NOT NULL AND {IS_TIMED_SQL})"
TIMED_AND_MEASURED_SQL = f"(SELECT * FROM {MEASURED_SQL} WHERE {IS_TIMED_SQL})"
FINITE_SQL = "CASE WHEN isfinite(temperature) THEN temperature END"


def validate_lines_sql(relation: str) -> str:
    """Build a subquery that adds each line's validation ``status`` and parsed fields to ``relation``."""
    return rf"""(
        SELECT * EXCLUDE (f), f[1] AS id, CASE
            WHEN line IS NULL THEN 'no_value' WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN epoch_s IS NULL THEN 'bad_epoch' WHEN isfinite(temperature) THEN 'ok'
            ELSE 'bad_temperature' END AS status
        FROM (
            SELECT *, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS epoch_s,
                CASE WHEN regexp_full_match(f[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    THEN try_cast(trim(f[3], ' ') AS DOUBLE) END AS temperature
            FROM (SELECT *, string_split(line, ',') AS f FROM {relation})))"""


PARSED_SQL = f"(SELECT line_id, id, epoch_s, temperature FROM {validate_lines_sql('sensor_lines')} WHERE status = 'ok')"
TIMED_PARSED_SQL = (
    f"(SELECT *, to_timestamp(epoch_s) AS ts FROM {PARSED_SQL} WHERE {IS_TIMED_SQL})"
)


def with_watermark_sql(relation: str, arrival_col: str) -> str:
    """Build a subquery that adds the watermark in effect when each row arrives, using a one-second delay."""
    return f"""(
        SELECT *, max(epoch_s) OVER (ORDER BY {arrival_col}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark_s
        FROM {relation})"""


ON_TIME_SQL = f"(SELECT * FROM {with_watermark_sql(TIMED_SQL, 'seq')} WHERE watermark_s IS NULL OR epoch_s >= watermark_s)"


def window_end_sql(size_s: int) -> str:
    return f"((epoch_s // {size_s} + 1) * {size_s})"


def split_words_sql(text: str) -> str:
    return f"list_filter(string_split({text}, ' '), lambda w: w <> '')"


def split_tokens_sql(text: str, separator: str) -> str:
    """Build an expression that splits ``text`` and drops trailing empty tokens. Separator matches must not overlap."""
    stripped = f"regexp_replace({text}, '({separator})+$', '')"
    tokens = f"string_split_regex({stripped}, '{separator}')"
    return f"CASE WHEN {text} = '' THEN [''] WHEN {stripped} = '' THEN [] ELSE {tokens} END"


def code_units_sql(text: str) -> str:
    code_points = f"list_transform(regexp_extract_all({text}, '(?s).'), lambda c: unicode(c)::BIGINT)"
    surrogate_pair = "[55296 + (p - 65536) // 1024, 56320 + (p - 65536) % 1024]"
    return f"flatten(list_transform({code_points}, lambda p: CASE WHEN p < 65536 THEN [p] ELSE {surrogate_pair} END))"


def scaled_hash_sql(text: str) -> str:
    unsigned = f"list_reduce({code_units_sql(text)}, lambda h, u: (31 * h + u) % 4294967296, 0::BIGINT)"
    signed = f"(({unsigned} + 2147483648) % 4294967296 - 2147483648)"
    clamped = f"greatest(least({signed} * 1.23::DOUBLE, 2147483647), -2147483648)"
    return f"CASE WHEN {text} IS NOT NULL THEN trunc({clamped})::INT END"


def split_rows_sql(relation: str, text: str, separator: str) -> str:
    """Build a subquery equivalent to a lateral join of ``relation`` with the split UDTF."""
    return f"""(
        SELECT * EXCLUDE (pieces), 'word_split' || piece AS word,
            'word_length=' || len({code_units_sql("piece")}) AS length
        FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1)::INT AS pos
              FROM (SELECT *, {split_tokens_sql(text, separator)} AS pieces FROM {relation})))"""


def max_changes_sql(relation: str, order: str) -> str:
    return f"""(
        WITH records AS (
            SELECT {order}, id, temperature,
                max(temperature)
                    OVER (PARTITION BY id ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old
            FROM {relation} QUALIFY old IS NULL OR temperature > old)
        SELECT {order}, 1 AS step, false AS is_add, id, old AS max_temp FROM records WHERE old IS NOT NULL
        UNION ALL SELECT {order}, 1 + (old IS NOT NULL)::INT, true, id, temperature FROM records)"""


def top_two_steps_sql(relation: str, order: str) -> str:
    """Build a subquery with the sensor's rank 1 and rank 2 temperatures ``before`` and ``after`` each row."""
    return f"""(
        SELECT {order}, id, rank, best[rank] AS after, earlier[rank] AS before, earlier IS NULL AS is_first
        FROM (SELECT *, lag(best) OVER (PARTITION BY id ORDER BY {order}) AS earlier
              FROM (SELECT {order}, id,
                  max(temperature, 2) OVER (PARTITION BY id ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS best
                    FROM {relation})),
            (VALUES (1), (2)) AS ranks(rank))"""


def top_two_changes_sql(relation: str, order: str) -> str:
    return f"""(
        WITH steps AS {top_two_steps_sql(relation, order)}
        SELECT {order}, rank AS step, false AS is_add, id, coalesce(before, {UNFILLED_SQL}) AS temp, rank
        FROM steps WHERE NOT is_first
        UNION ALL SELECT {order}, rank + 2 * (NOT is_first)::INT, true, id, coalesce(after, {UNFILLED_SQL}), rank
        FROM steps)"""
