"""Queries that store, route and print typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.catalog import register_scaled_hash, register_split_udtf
from rillwork.jobs import loads
from rillwork.jobs import readings as jobs
from rillwork.queries.inputs import (
    FINITE_SQL,
    IS_TIMED_SQL,
    TIMED_AND_MEASURED_SQL,
    union_with_labels,
    run_job_on_table,
    scaled_hash_sql,
    stored_readings,
    table_path,
)
from rillwork.session import new_scratch_path


def overwritten_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all readings to CSV, overwrite that export, and read the result back."""
    source_path = table_path(data_dir, "sensor_readings")
    target_path = new_scratch_path(spark, "exported")
    loads.export_csv(spark, source_path, target_path)
    return loads.export_csv(spark, source_path, target_path, if_exists="replace")


REWRITTEN_CSV_SQL = "SELECT seq, id, epoch_s, temperature FROM sensor_readings"


def printed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted output line for each reading and each changelog row."""
    output_dir = new_scratch_path(spark, "printed")
    readings = loads.print_table(
        spark,
        table_path(data_dir, "sensor_readings"),
        f"{output_dir}/readings",
        "result",
    )
    changes = loads.print_table(
        spark, table_path(data_dir, "temp_changes"), f"{output_dir}/changes"
    )
    return union_with_labels({"readings": readings, "changes": changes}, "origin")


def archived_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the readings by event day and return summary statistics for each day."""
    return run_job_on_table(jobs.archive_by_day, spark, data_dir, "sensor_readings")


ARCHIVED_DAYS_SQL = f"""
    SELECT CASE WHEN {IS_TIMED_SQL} THEN (DATE '1970-01-01' + (epoch_s // 86400)::INT)::VARCHAR
        ELSE 'unknown' END AS event_day,
        count(*) AS readings, count(DISTINCT id) AS sensors, min(seq) AS min_seq, max(seq) AS max_seq
    FROM sensor_readings GROUP BY event_day"""


def deduplicated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings stream on ``(id, epoch_s, temperature)``, keeping the first occurrence."""
    return run_job_on_table(
        jobs.drop_retransmissions, spark, data_dir, "sensor_readings"
    )


FIRST_COPIES_SQL = """
    SELECT min(seq) AS seq, id, epoch_s, temperature FROM sensor_readings GROUP BY id, epoch_s, temperature"""


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's latest reading into the sensor snapshot and return the result."""
    snapshot = table_path(data_dir, "sensor_snapshot")
    latest_df = run_job_on_table(
        jobs.upsert_latest, spark, data_dir, "sensor_readings", snapshot=snapshot
    )
    return latest_df.select("id", "epoch_s", "temperature", "action")


LATEST_READINGS_SQL = f"""
    WITH newest AS (
        SELECT * FROM {TIMED_AND_MEASURED_SQL}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY epoch_s DESC, seq DESC) = 1),
    paired AS (
        SELECT coalesce(n.id, s.id) AS id, n, s, CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN n.id IS NOT NULL AND (s.epoch_s IS NULL OR n.epoch_s >= s.epoch_s) THEN 'updated'
                ELSE 'kept' END AS action
        FROM newest n FULL JOIN sensor_snapshot s ON n.id = s.id)
    SELECT id, if(action = 'kept', s.epoch_s, n.epoch_s) AS epoch_s,
        if(action = 'kept', s.temperature, n.temperature) AS temperature, action
    FROM paired"""


def shard_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and sensors in each of 64 shards."""
    return run_job_on_table(loads.shard_readings, spark, data_dir, "sensor_readings")


SHARD_LOADS_SQL = f"""
    SELECT ({scaled_hash_sql("id")} % 64 + 64) % 64 AS shard, sum(readings)::BIGINT AS readings, count(*) AS sensors
    FROM (SELECT id, count(*) AS readings FROM sensor_readings WHERE id IS NOT NULL GROUP BY id) GROUP BY shard"""


def id_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by id token. Rows are pre-aggregated by id so that each id is split only once."""
    register_split_udtf(spark, "split_id", "_")
    register_scaled_hash(spark, "hash_token")
    statement = """
        WITH sensors AS (
            SELECT id, count(*) AS readings,
                max(temperature) FILTER (WHERE abs(temperature) < double('inf')) AS max_temp
            FROM {readings} WHERE id IS NOT NULL GROUP BY id),
        tokens AS (
            SELECT piece AS token, sum(readings) AS occurrences, count(DISTINCT id) AS sensors,
                max(max_temp) AS max_temp
            FROM sensors, LATERAL split_id(id) WHERE piece != '' GROUP BY piece)
        SELECT *, hash_token(token) AS token_hash FROM tokens"""
    return spark.sql(statement, readings=stored_readings(spark, data_dir))


ID_TOKENS_SQL = f"""
    SELECT *, {scaled_hash_sql("token")} AS token_hash FROM (
        SELECT token, count(*) AS occurrences, count(DISTINCT id) AS sensors, max({FINITE_SQL}) AS max_temp
        FROM (SELECT id, temperature, unnest(string_split(id, '_')) AS token FROM sensor_readings)
        WHERE token <> '' GROUP BY token)"""
