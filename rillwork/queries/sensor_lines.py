"""Queries on raw sensor lines."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs import loads, sensor_streams
from rillwork.plans.joins import union_by_name
from rillwork.queries.inputs import (
    PARSED_SQL,
    TIMED_PARSED_SQL,
    validate_lines_sql,
    union_with_labels,
    with_watermark_sql,
    max_changes_sql,
    run_job_on_table,
    scaled_hash_sql,
    split_rows_sql,
    top_two_changes_sql,
    window_end_sql,
)


def _run(job: Callable[..., Any], spark: SparkSession, data_dir: str, **options):
    return run_job_on_table(
        job, spark, data_dir, "sensor_lines", input_format="parquet", **options
    )


def readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line of the stream into a typed reading."""
    return _run(sensor_streams.load_readings, spark, data_dir)


READINGS_TABLE_SQL = f"SELECT * FROM {PARSED_SQL}"


def csv_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id of each valid record from a registered CSV table."""
    return _run(loads.select_from_csv, spark, data_dir)


CSV_IDS_SQL = f"SELECT id FROM {PARSED_SQL}"


def exported_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one sensor's temperatures to a CSV table and read them back."""
    return _run(sensor_streams.export_sensor, spark, data_dir)


EXPORTED_SENSOR_SQL = f"SELECT id, temperature FROM {PARSED_SQL} WHERE id = 'sensor_1'"


def filtered_and_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sensor's readings and the updates to every sensor's running maximum, from a single stream."""
    return union_with_labels(
        _run(sensor_streams.filter_and_track_maxima, spark, data_dir), "branch"
    )


FILTERED_AND_MAXIMA_SQL = f"""
    SELECT 'filter' AS branch, line_id, id, temperature FROM {PARSED_SQL} WHERE id = 'sensor_1'
    UNION ALL SELECT 'max', line_id, id, max_temp FROM {max_changes_sql(PARSED_SQL, "line_id")} WHERE is_add"""


def event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-minute and 10-second tumbling counts and a three-row moving mean, with a 1-second watermark delay."""
    outputs = _run(sensor_streams.window_readings, spark, data_dir, end_of_input=True)
    outputs["over_3"] = outputs.pop("moving_mean")
    branches = {
        name: df.withColumnRenamed("window_end", "ts") for name, df in outputs.items()
    }
    return union_with_labels(branches, "branch").select(
        "branch", "id", "ts", "line_id", "cnt", "avg_temp"
    )


EVENT_TIME_WINDOWS_SQL = f"""
    WITH marked AS {with_watermark_sql(TIMED_PARSED_SQL, "line_id")}
    SELECT 'over_3' AS branch, id, ts, line_id, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
    FROM marked WHERE watermark_s IS NULL OR epoch_s >= watermark_s
    WINDOW w AS (PARTITION BY id ORDER BY epoch_s, line_id ROWS 2 PRECEDING)
    UNION ALL SELECT 'tumble_10m', id, to_timestamp({window_end_sql(600)}) AS ends, NULL, count(*), NULL
    FROM marked WHERE watermark_s IS NULL OR {window_end_sql(600)} > watermark_s GROUP BY id, ends
    UNION ALL SELECT 'tumble_10s', id, to_timestamp({window_end_sql(10)}) AS ends, NULL, count(*), NULL
    FROM marked WHERE watermark_s IS NULL OR {window_end_sql(10)} > watermark_s GROUP BY id, ends"""


def id_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaled hash of the id for each reading with a valid event time."""
    return _run(sensor_streams.hash_ids, spark, data_dir)


ID_HASHES_SQL = f"SELECT line_id, id, ts, {scaled_hash_sql('id')} AS id_hash FROM {TIMED_PARSED_SQL}"


def exploded_id_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each reading with a valid event time into one row per id token."""
    return _run(sensor_streams.split_ids, spark, data_dir)


ID_PIECES_SQL = f"SELECT line_id, pos, id, ts, word, length FROM {split_rows_sql(TIMED_PARSED_SQL, 'id', '_')}"


def mean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each sensor's running mean temperature as deletes and inserts."""
    return _run(sensor_streams.track_means, spark, data_dir)


MEAN_CHANGES_SQL = f"""
    WITH means AS (
        SELECT line_id, id, avg(temperature) OVER (w ROWS UNBOUNDED PRECEDING) AS mean,
            abs(temperature - avg(temperature) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS distance
        FROM {PARSED_SQL} WINDOW w AS (PARTITION BY id ORDER BY line_id)),
    moves AS (SELECT *, lag(mean) OVER (PARTITION BY id ORDER BY line_id) AS old
        FROM means WHERE distance IS NULL OR distance > 1e-9)
    SELECT line_id, 1 AS step, false AS is_add, id, old AS avg_temp FROM moves WHERE old IS NOT NULL
    UNION ALL SELECT line_id, 1 + (old IS NOT NULL)::INT, true, id, mean FROM moves"""


def top_two_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each sensor's top two temperatures, re-emitting both ranks for every reading."""
    return _run(sensor_streams.track_top_two, spark, data_dir)


TOP_TWO_CHANGES_SQL = f"SELECT * FROM {top_two_changes_sql(PARSED_SQL, 'line_id')}"


def line_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the readings and quarantine tables to return each line's status and, if valid, its parsed fields."""
    outputs = _run(loads.validate_lines, spark, data_dir)
    combined_df = union_by_name(
        outputs["readings"].withColumn("status", F.lit("ok")), outputs["quarantine"]
    )
    return combined_df.select("line_id", "status", "id", "epoch_s", "temperature")


LINE_STATUSES_SQL = f"""
    SELECT line_id, status, CASE WHEN status = 'ok' THEN id END AS id,
        CASE WHEN status = 'ok' THEN epoch_s END AS epoch_s,
        CASE WHEN status = 'ok' THEN temperature END AS temperature
    FROM {validate_lines_sql("sensor_lines")}"""


def file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid lines and loaded rows per file. A file with any invalid line is rejected entirely."""
    return _run(loads.load_clean_files, spark, data_dir)


FILE_LOADS_SQL = f"""
    SELECT file_name, count(*) AS line_count, count(*) FILTER (status <> 'ok') AS bad_lines,
        min(line_id) FILTER (status <> 'ok') AS first_bad_line_id,
        CASE WHEN bool_and(status = 'ok') THEN count(*) ELSE 0 END AS rows_loaded
    FROM {validate_lines_sql("sensor_lines")} GROUP BY file_name"""
