"""Queries covering each kind of user-defined function: scalar, table, aggregate and table aggregate."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.catalog import register_scaled_hash, register_split_udtf
from rillwork.jobs.readings import keep_aggregate, track_aggregate, track_aggregates
from rillwork.jobs.sensor_streams import hash_ids, track_line_aggregate
from rillwork.operators import aggregates
from rillwork.operators.changelog import MEAN_TOLERANCE
from rillwork.operators.lateral import join_lateral, explode_tokens
from rillwork.operators.readings import with_event_time
from rillwork.queries.inputs import (
    MEASURED_SQL,
    PARSED_SQL,
    TIMED_PARSED_SQL,
    read_parsed_readings,
    run_job_on_table,
    scaled_hash_sql,
    split_rows_sql,
    read_text_lines,
    top_two_changes_sql,
)

_ID_PIECES_SQL = split_rows_sql(TIMED_PARSED_SQL, "id", "_")


def _readings_with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_time(read_parsed_readings(spark, data_dir))


def custom_scalar_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the byte length of each id, using a custom vectorised UDF in place of the default hash."""

    @F.arrow_udf("int")
    def size_in_bytes(ids: pa.Array) -> pa.Array:
        return pc.binary_length(ids).cast(pa.int32())

    sizes_df = run_job_on_table(
        hash_ids,
        spark,
        data_dir,
        "sensor_lines",
        function=size_in_bytes,
        input_format="parquet",
    )
    return sizes_df.withColumnRenamed("id_hash", "id_bytes")


OWN_SCALAR_FUNCTION_SQL = (
    f"SELECT line_id, id, ts, strlen(id)::INT AS id_bytes FROM {TIMED_PARSED_SQL}"
)


def registered_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaled hash of each timestamped reading's id by calling the registered function from SQL."""
    register_scaled_hash(spark, "scaled_hash")
    statement = "SELECT line_id, id, ts, scaled_hash(id) AS id_hash FROM {readings}"
    return spark.sql(statement, readings=_readings_with_event_time(spark, data_dir))


REGISTERED_HASH_SQL = f"SELECT line_id, id, ts, {scaled_hash_sql('id')} AS id_hash FROM {TIMED_PARSED_SQL}"


def joined_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each timestamped reading into one row per id token, using the DataFrame API."""
    return explode_tokens(_readings_with_event_time(spark, data_dir), "id", "_").select(
        "line_id", "id", "ts", "word", "length"
    )


JOINED_PIECES_SQL = f"SELECT line_id, id, ts, word, length FROM {_ID_PIECES_SQL}"


def registered_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each timestamped reading into one row per id token, using a SQL lateral join on a registered UDTF."""
    register_split_udtf(spark, "split_pieces", "_")
    statement = (
        "SELECT line_id, id, ts, word, length FROM {readings}, LATERAL split_pieces(id)"
    )
    return spark.sql(statement, readings=_readings_with_event_time(spark, data_dir))


REGISTERED_PIECES_SQL = JOINED_PIECES_SQL


def custom_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateral join the text lines to a custom table function that returns one row per comma-separated clause."""

    def split_clauses(line: Column) -> Column:
        return F.transform(
            F.split(line, ","),
            lambda clause, index: F.struct(
                (index + 1).alias("pos"), clause.alias("clause")
            ),
        )

    return join_lateral(read_text_lines(spark, data_dir), split_clauses, "line").select(
        "line_id", "pos", "clause"
    )


OWN_TABLE_FUNCTION_SQL = """
    SELECT line_id, generate_subscripts(clauses, 1)::INT AS pos, unnest(clauses) AS clause
    FROM (SELECT line_id, string_split(line, ',') AS clauses FROM text_lines)"""


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a table of each sensor's mean, updated incrementally from the stream by a user-defined aggregate."""
    return run_job_on_table(
        keep_aggregate, spark, data_dir, "sensor_readings", aggregate=aggregates.mean()
    )


OWN_AGGREGATE_SQL = (
    f"SELECT id, avg(temperature) AS avg_temp FROM {MEASURED_SQL} GROUP BY id"
)


def custom_table_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-reading changelog of a user-defined table aggregate that tracks the top two values."""
    top_two_agg = aggregates.highest(2)
    return run_job_on_table(
        track_aggregate,
        spark,
        data_dir,
        "sensor_readings",
        aggregate=top_two_agg,
        emit_unchanged=True,
    )


OWN_TABLE_AGGREGATE_SQL = f"SELECT * FROM {top_two_changes_sql(MEASURED_SQL, 'seq')}"


def mode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each sensor's temperature modes, from a user-defined table aggregate whose row count varies."""
    options = {
        "aggregate": aggregates.most_frequent(),
        "emit_unchanged": True,
        "input_format": "parquet",
    }
    return run_job_on_table(
        track_line_aggregate, spark, data_dir, "sensor_lines", **options
    )


COMMONEST_CHANGES_SQL = f"""
    WITH counted AS (
        SELECT line_id, id, temperature + 0 AS temp,
            count(*) OVER (PARTITION BY id, temperature ORDER BY line_id) AS cnt
        FROM {PARSED_SQL}),
    steps AS (
        SELECT line_id, id, max(cnt) OVER w AS cnt, lead(line_id) OVER w AS next_line
        FROM counted WINDOW w AS (PARTITION BY id ORDER BY line_id)),
    shown AS (SELECT s.*, c.temp FROM steps s JOIN counted c USING (id, cnt) WHERE c.line_id <= s.line_id),
    changes AS (
        SELECT line_id, true AS is_add, id, temp, cnt FROM shown
        UNION ALL SELECT next_line, false, id, temp, cnt FROM shown WHERE next_line IS NOT NULL)
    SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY is_add, temp))::INT AS step, * EXCLUDE (line_id)
    FROM changes"""


def custom_aggregate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-reading changelogs of two user-defined aggregates: mean (mergeable) and longest increasing run (not mergeable)."""
    aggs_by_name = {
        "mean": aggregates.mean("value", MEAN_TOLERANCE),
        "rise": aggregates.longest_rise_length("value"),
    }
    return run_job_on_table(
        track_aggregates, spark, data_dir, "sensor_readings", aggregates=aggs_by_name
    )


OWN_AGGREGATE_CHANGES_SQL = f"""
    WITH steps AS (
        SELECT seq, id, temperature, avg(temperature) OVER w AS mean, row_number() OVER w AS place,
            temperature > lag(temperature) OVER w AS rises
        FROM {MEASURED_SQL} WINDOW w AS (PARTITION BY id ORDER BY seq)),
    lengths AS (
        SELECT *, lag(mean) OVER w AS mean_before, place + 1 - max(if(rises, 0, place)) OVER w AS length
        FROM steps WINDOW w AS (PARTITION BY id ORDER BY seq)),
    shown AS (
        SELECT 'mean' AS agg_name, seq, id, mean AS value FROM lengths
        WHERE coalesce(abs(temperature - mean_before) > {MEAN_TOLERANCE}, true)
        UNION ALL SELECT 'rise', seq, id, length FROM lengths QUALIFY length > coalesce(
            max(length) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)),
    paired AS (SELECT *, lag(value) OVER (PARTITION BY agg_name, id ORDER BY seq) AS old FROM shown)
    SELECT agg_name, seq, 1 AS step, false AS is_add, id, old AS value FROM paired WHERE old IS NOT NULL
    UNION ALL SELECT agg_name, seq, 1 + (old IS NOT NULL)::INT, true, id, value FROM paired"""
