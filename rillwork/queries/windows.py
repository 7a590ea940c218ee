"""Queries on tumbling windows, watermarks and late readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import TEN_MINUTES, TEN_SECONDS
from rillwork.jobs import windows as jobs
from rillwork.operators.ranking import top_k_values
from rillwork.operators.readings import measured, filter_timed_readings, with_event_time
from rillwork.operators.tumbling import (
    compute_peak_rates,
    aggregate_tumbling_windows,
    with_window_end,
)
from rillwork.operators.watermarks import count_dropped_by_delay
from rillwork.queries.inputs import (
    IS_TIMED_SQL,
    TIMED_AND_MEASURED_SQL,
    TIMED_SQL,
    UNFILLED_SQL,
    with_watermark_sql,
    run_job_on_table,
    stored_readings,
    table_path,
    window_end_sql,
)
from rillwork.session import new_scratch_path

DELAYS_S = (0, 1, 2, 5, 10, 60, 600, 3600)

_MARKED_SQL = with_watermark_sql(TIMED_SQL, "seq")
_WINDOW_END_SQL = f"to_timestamp({window_end_sql(600)}) AS window_end"


def ten_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored readings per id and 10-minute window. Uses ``count(id)``, so the null id has a count of 0."""
    readings_df = with_event_time(stored_readings(spark, data_dir))
    return aggregate_tumbling_windows(
        readings_df, ["id"], "ts", "10 minutes", F.count("id").alias("cnt")
    )


TEN_MINUTE_COUNTS_SQL = f"""
    SELECT id, {_WINDOW_END_SQL}, count(id) AS cnt FROM sensor_readings WHERE {IS_TIMED_SQL} GROUP BY ALL"""


def ten_second_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored readings per id and 10-second window, using SQL on the ``timed_readings`` temp view."""
    with_event_time(stored_readings(spark, data_dir)).createOrReplaceTempView(
        "timed_readings"
    )
    return spark.sql(
        "SELECT id, window.end AS window_end, count(*) AS cnt FROM timed_readings GROUP BY id, window(ts, '10 seconds')"
    )


TEN_SECOND_COUNTS_SQL = f"""
    SELECT id, to_timestamp({window_end_sql(10)}) AS window_end, count(*) AS cnt
    FROM sensor_readings WHERE {IS_TIMED_SQL} GROUP BY ALL"""


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events per type and 10-minute window."""
    return run_job_on_table(
        jobs.count_per_window, spark, data_dir, "events", key="event_type", time="ts"
    )


EVENT_COUNTS_SQL = """
    SELECT event_type, time_bucket(INTERVAL 10 MINUTES, ts) + INTERVAL 10 MINUTES AS window_end, count(*) AS cnt
    FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings behind the one-second watermark, flagging whether their windows had already closed."""
    return run_job_on_table(jobs.collect_late, spark, data_dir, "sensor_readings")


LATE_READINGS_SQL = f"""
    SELECT seq, id, epoch_s, watermark_s, {window_end_sql(10)} <= watermark_s AS missed_10s,
        {window_end_sql(600)} <= watermark_s AS missed_10m
    FROM {_MARKED_SQL} WHERE epoch_s < watermark_s"""


def on_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming 10-minute counts, which exclude readings that arrived after their window closed."""
    return run_job_on_table(jobs.count_on_time, spark, data_dir, "sensor_readings")


ON_TIME_COUNTS_SQL = f"""
    SELECT id, {_WINDOW_END_SQL}, count(*) AS cnt FROM {_MARKED_SQL}
    WHERE watermark_s IS NULL OR {window_end_sql(600)} > watermark_s GROUP BY ALL"""


def corrected_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the streaming counts that dropped late readings and return the corrected windows."""
    source_path = table_path(data_dir, "sensor_readings")
    counts_path = new_scratch_path(spark, "repaired-counts")
    jobs.count_on_time(spark, source_path, counts_path)
    return jobs.repair_counts(spark, source_path, counts_path)


CORRECTED_WINDOWS_SQL = f"""
    SELECT id, {_WINDOW_END_SQL},
        count(*) FILTER (watermark_s IS NULL OR {window_end_sql(600)} > watermark_s) AS streamed_cnt,
        count(*) AS full_cnt
    FROM {_MARKED_SQL} GROUP BY ALL HAVING full_cnt > streamed_cnt"""


def losses_per_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that would be dropped under each watermark delay in ``DELAYS_S``."""
    return count_dropped_by_delay(
        filter_timed_readings(stored_readings(spark, data_dir)), "seq", DELAYS_S
    )


LOSSES_PER_DELAY_SQL = f"""
    SELECT delay_s, count(seq) AS readings, count(*) FILTER (epoch_s < watermark_s + 1 - delay_s) AS late_rows,
        count(*) FILTER ({window_end_sql(10)} <= watermark_s + 1 - delay_s) AS missed_10s,
        count(*) FILTER ({window_end_sql(600)} <= watermark_s + 1 - delay_s) AS missed_10m
    FROM (SELECT unnest({list(DELAYS_S)}) AS delay_s) LEFT JOIN {_MARKED_SQL} ON true GROUP BY delay_s"""


def window_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's streaming count, minimum, maximum and mean per 10-minute window. Late readings may be dropped."""
    return run_job_on_table(
        jobs.window_statistics, spark, data_dir, "sensor_readings", end_of_input=True
    )


def window_top_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's two highest temperatures per 10-minute window."""
    readings_df = with_window_end(
        filter_timed_readings(measured(stored_readings(spark, data_dir))),
        "epoch_s",
        TEN_MINUTES,
    )
    return top_k_values(
        readings_df, ["id", "window_end"], "temperature"
    ).withColumnRenamed("temperature", "temp")


WINDOW_TOP_TWO_SQL = f"""
    SELECT id, window_end, rank, coalesce(best[rank], {UNFILLED_SQL}) AS temp
    FROM (SELECT id, {_WINDOW_END_SQL}, max(temperature, 2) AS best FROM {TIMED_AND_MEASURED_SQL} GROUP BY ALL),
        (VALUES (1), (2)) AS ranks(rank)"""


def hottest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sensors by maximum temperature in each 10-minute window of the stream."""
    return run_job_on_table(jobs.rank_hottest, spark, data_dir, "sensor_readings")


HOTTEST_SENSORS_SQL = f"""
    SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY max_temp DESC, id)::INT AS rank, id, max_temp
    FROM (SELECT {_WINDOW_END_SQL}, id, max(temperature) AS max_temp FROM {TIMED_AND_MEASURED_SQL} GROUP BY ALL)
    QUALIFY rank <= 10"""


def reporting_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10-second interval with the most readings for each sensor and 10-minute window."""
    return compute_peak_rates(
        filter_timed_readings(stored_readings(spark, data_dir)),
        ["id"],
        "epoch_s",
        TEN_SECONDS,
        TEN_MINUTES,
    )


REPORTING_PEAKS_SQL = f"""
    SELECT id, window_end, sum(n)::BIGINT AS cnt, count(*)::INT AS active_slots, max(n) AS peak_cnt,
        first(slot_end ORDER BY n DESC, slot_end) AS peak_end
    FROM (SELECT id, {_WINDOW_END_SQL}, to_timestamp({window_end_sql(10)}) AS slot_end, count(*) AS n
        FROM {TIMED_SQL} GROUP BY ALL)
    GROUP BY id, window_end"""


def active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct sensor count per 10-minute window and per day of the stream."""
    return run_job_on_table(
        jobs.estimate_active_sensors, spark, data_dir, "sensor_readings"
    )
