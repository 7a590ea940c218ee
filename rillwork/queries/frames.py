"""Window function (OVER) queries on readings, partitioned by sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import TEN_MINUTES, event_time
from rillwork.jobs import windows as jobs
from rillwork.jobs.statements import run_batch_over_query
from rillwork.operators import frames
from rillwork.operators.outliers import detect_spikes
from rillwork.operators.readings import measured, filter_timed_readings
from rillwork.operators.tumbling import find_time_gaps
from rillwork.plans.slices import SlicePlan
from rillwork.queries.inputs import (
    FINITE_SQL,
    ON_TIME_SQL,
    TIMED_AND_MEASURED_SQL,
    TIMED_PARSED_SQL,
    TIMED_SQL,
    materialize_parsed_readings,
    run_job_on_table,
    stored_readings,
)


def _means_sql(relation: str, frame_spec: str, arrival: str = "seq") -> str:
    return f"""
        SELECT {arrival}, id, to_timestamp(epoch_s) AS ts, count(*) OVER w AS cnt, avg({FINITE_SQL}) OVER w AS avg_temp
        FROM {relation} WINDOW w AS (PARTITION BY id ORDER BY {frame_spec})"""


def _plan_event_time_slices(
    readings: DataFrame, arrival: str = "seq", finite: bool = False
) -> tuple[DataFrame, SlicePlan]:
    valid_df = filter_timed_readings(measured(readings) if finite else readings)
    return valid_df, SlicePlan.plan(
        valid_df, ["id"], ["epoch_s", arrival], readings.count()
    )


def _load_lines_in_event_time(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SlicePlan]:
    return _plan_event_time_slices(
        materialize_parsed_readings(spark, data_dir), "line_id"
    )


def _select_means(
    windowed_df: DataFrame, prefix: str = "", arrival: str = "seq"
) -> DataFrame:
    agg_cols = [
        F.col(f"{prefix}cnt").alias("cnt"),
        F.col(f"{prefix}mean").alias("avg_temp"),
    ]
    return windowed_df.select(
        arrival, "id", event_time("epoch_s").alias("ts"), *agg_cols
    )


def three_row_means(
    spark: SparkSession, data_dir: str, preceding: int = 2
) -> DataFrame:
    """Compute the moving count and mean over each stored reading and the ``preceding`` rows before it."""
    readings, slice_plan = _plan_event_time_slices(stored_readings(spark, data_dir))
    return _select_means(
        frames.moving_mean_by_rows(readings, slice_plan, "temperature", preceding)
    )


THREE_ROW_MEANS_SQL = _means_sql(TIMED_SQL, "epoch_s, seq ROWS 2 PRECEDING")


def named_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same result as ``three_row_means`` using SQL with a named window."""
    statement = """
        SELECT seq, id, ts, count(*) OVER w AS cnt,
            avg(CASE WHEN abs(temperature) < double('inf') THEN temperature END) OVER w AS avg_temp
        FROM readings WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""
    return run_batch_over_query(stored_readings(spark, data_dir), statement)


NAMED_WINDOW_MEANS_SQL = THREE_ROW_MEANS_SQL


def minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-minute count and mean for each stored reading."""
    return _select_means(
        frames.moving_mean_by_time(
            *_plan_event_time_slices(stored_readings(spark, data_dir)),
            "temperature",
            60,
        )
    )


MINUTE_MEANS_SQL = _means_sql(TIMED_SQL, "epoch_s RANGE 60 PRECEDING")


def cumulative_means_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's cumulative count and mean with a ROWS frame."""
    return _select_means(
        frames.cumulative_mean(
            *_plan_event_time_slices(stored_readings(spark, data_dir)), "temperature"
        ),
        "rows_",
    )


MEANS_UP_TO_ROW_SQL = _means_sql(TIMED_SQL, "epoch_s, seq ROWS UNBOUNDED PRECEDING")


def means_up_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's cumulative count and mean with a RANGE frame, including timestamp ties."""
    return _select_means(
        frames.cumulative_mean(
            *_plan_event_time_slices(stored_readings(spark, data_dir)), "temperature"
        ),
        "range_",
    )


MEANS_UP_TO_TIME_SQL = _means_sql(TIMED_SQL, "epoch_s RANGE UNBOUNDED PRECEDING")


def line_means_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving count and mean over each valid sensor line and the ten preceding rows."""
    readings, slice_plan = _load_lines_in_event_time(spark, data_dir)
    return _select_means(
        frames.moving_mean_by_rows(readings, slice_plan, "temperature", 10),
        arrival="line_id",
    )


LINE_MEANS_BY_ROWS_SQL = _means_sql(
    TIMED_PARSED_SQL, "epoch_s, line_id ROWS 10 PRECEDING", "line_id"
)


def line_means_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-minute count and mean for each valid sensor line."""
    readings, slice_plan = _load_lines_in_event_time(spark, data_dir)
    return _select_means(
        frames.moving_mean_by_time(readings, slice_plan, "temperature", 60),
        arrival="line_id",
    )


LINE_MEANS_BY_TIME_SQL = _means_sql(
    TIMED_PARSED_SQL, "epoch_s RANGE 60 PRECEDING", "line_id"
)


def cumulative_line_means_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's cumulative count and mean over valid lines with a ROWS frame."""
    return _select_means(
        frames.cumulative_mean(
            *_load_lines_in_event_time(spark, data_dir), "temperature"
        ),
        "rows_",
        "line_id",
    )


LINE_MEANS_UP_TO_ROW_SQL = _means_sql(
    TIMED_PARSED_SQL, "epoch_s, line_id ROWS UNBOUNDED PRECEDING", "line_id"
)


def cumulative_line_means_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's cumulative count and mean over valid lines with a RANGE frame, including timestamp ties."""
    return _select_means(
        frames.cumulative_mean(
            *_load_lines_in_event_time(spark, data_dir), "temperature"
        ),
        "range_",
        "line_id",
    )


LINE_MEANS_UP_TO_TIME_SQL = _means_sql(
    TIMED_PARSED_SQL, "epoch_s RANGE UNBOUNDED PRECEDING", "line_id"
)


def streamed_three_row_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-row moving count and mean on the stream, dropping late readings."""
    return run_job_on_table(
        jobs.stream_mean_by_rows, spark, data_dir, "sensor_readings", end_of_input=True
    )


STREAMED_THREE_ROW_MEANS_SQL = _means_sql(ON_TIME_SQL, "epoch_s, seq ROWS 2 PRECEDING")


def streamed_minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-minute count and mean on the stream, dropping late readings."""
    return run_job_on_table(
        jobs.stream_mean_by_time, spark, data_dir, "sensor_readings", end_of_input=True
    )


STREAMED_MINUTE_MEANS_SQL = _means_sql(ON_TIME_SQL, "epoch_s RANGE 60 PRECEDING")


def streamed_cumulative_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative count and mean on the stream with both ROWS and RANGE frames, dropping late readings."""
    return run_job_on_table(
        jobs.stream_cumulative_mean,
        spark,
        data_dir,
        "sensor_readings",
        end_of_input=True,
    )


STREAMED_CUMULATIVE_MEANS_SQL = f"""
    SELECT seq, id, to_timestamp(epoch_s) AS ts, count(*) OVER by_rows AS rows_cnt,
        avg({FINITE_SQL}) OVER by_rows AS rows_avg,
        count(*) OVER by_time AS range_cnt, avg({FINITE_SQL}) OVER by_time AS range_avg
    FROM {ON_TIME_SQL}
    WINDOW by_rows AS (PARTITION BY id ORDER BY epoch_s, seq), by_time AS (PARTITION BY id ORDER BY epoch_s)"""


def spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that deviate by more than five degrees from the mean of the sensor's previous ten."""
    readings, slice_plan = _plan_event_time_slices(
        stored_readings(spark, data_dir), finite=True
    )
    alerts = detect_spikes(
        readings, slice_plan, "temperature", preceding=10, distance=5.0
    )
    return alerts.select(
        "seq", "id", event_time("epoch_s").alias("ts"), "temperature", "baseline"
    )


SPIKE_ALERTS_SQL = f"""
    SELECT seq, id, to_timestamp(epoch_s) AS ts, temperature, avg(temperature) OVER w AS baseline
    FROM {TIMED_AND_MEASURED_SQL}
    WINDOW w AS (PARTITION BY id ORDER BY epoch_s, seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 10 AND abs(temperature - baseline) > 5.000001"""


def sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than ten minutes in each sensor's readings, including ongoing gaps."""
    return find_time_gaps(
        filter_timed_readings(stored_readings(spark, data_dir)),
        ["id"],
        "epoch_s",
        TEN_MINUTES,
    )


SENSOR_SILENCES_SQL = f"""
    SELECT id, to_timestamp(epoch_s) AS last_heard, to_timestamp(next_s) AS next_heard,
        coalesce(next_s, latest_s) - epoch_s AS silent_s
    FROM (SELECT id, epoch_s, lead(epoch_s) OVER (PARTITION BY id ORDER BY epoch_s) AS next_s,
        max(epoch_s) OVER () AS latest_s
          FROM {TIMED_SQL})
    WHERE silent_s > 600"""
