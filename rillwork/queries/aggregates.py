"""Per-sensor aggregates, rankings and models over typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs import models
from rillwork.jobs import readings as jobs
from rillwork.operators import aggregates
from rillwork.operators.changelog import running_sum, top_two_changelog
from rillwork.operators.clustering import cluster_values
from rillwork.operators.folds import aggregate_by_key
from rillwork.operators.outliers import compute_clipped_mean
from rillwork.operators.ranking import top_k, top_k_values
from rillwork.operators.readings import measured
from rillwork.operators.scans import FiniteSum
from rillwork.plans.lineage import materialize
from rillwork.plans.slices import SlicePlan
from rillwork.queries.inputs import (
    MEASURED_SQL,
    UNFILLED_SQL,
    max_changes_sql,
    run_job_on_table,
    stored_readings,
    top_two_steps_sql,
)

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Bounds the rank error of each estimate to 0.1% of the sensor's readings.
_QUANTILE_ACCURACY = 1000


def _load_in_arrival_order(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SlicePlan]:
    readings_df = stored_readings(spark, data_dir)
    return measured(readings_df), SlicePlan.plan(
        measured(readings_df), ["id"], ["seq"], readings_df.count()
    )


def sensor_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature per id after processing the whole stream."""
    return run_job_on_table(jobs.keep_maxima, spark, data_dir, "sensor_readings")


SENSOR_MAXIMA_SQL = """
    SELECT id, max(temperature) FILTER (NOT isnan(temperature)) AS max_temp FROM sensor_readings GROUP BY id"""


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's running sum of temperatures at every reading."""
    return running_sum(*_load_in_arrival_order(spark, data_dir), "temperature").select(
        "seq", "id", "total"
    )


RUNNING_TOTALS_SQL = f"""
    SELECT seq, id, sum(temperature) OVER (PARTITION BY id ORDER BY seq) AS total FROM {MEASURED_SQL}"""


def top_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two highest temperatures per id, padded to exactly two rows."""
    return top_k_values(
        stored_readings(spark, data_dir), ["id"], "temperature"
    ).withColumnRenamed("temperature", "temp")


TOP_TWO_SQL = f"""
    SELECT id, rank, coalesce(best[rank], {UNFILLED_SQL}) AS temp
    FROM (SELECT id, max(temperature, 2) FILTER (NOT isnan(temperature) AND temperature >= {UNFILLED_SQL}) AS best
          FROM sensor_readings GROUP BY id), (VALUES (1), (2)) AS ranks(rank)"""


def hottest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's five hottest readings, breaking ties by earliest arrival."""
    ranked_df = top_k(
        measured(stored_readings(spark, data_dir)),
        ["id"],
        [F.desc("temperature"), F.asc("seq")],
        5,
    )
    return ranked_df.select("id", "rank", "seq", "epoch_s", "temperature")


HOTTEST_READINGS_SQL = f"""
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY temperature DESC, seq)::INT AS rank, seq, epoch_s,
        temperature
    FROM {MEASURED_SQL} QUALIFY rank <= 5"""


def sensor_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's count, mean and standard deviation with a mergeable user-defined aggregate."""
    return aggregate_by_key(
        measured(stored_readings(spark, data_dir)),
        ["id"],
        ["temperature"],
        aggregates.moments(),
    )


SENSOR_MOMENTS_SQL = f"""
    SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp, stddev_pop(temperature) AS stddev_temp
    FROM {MEASURED_SQL} GROUP BY id"""


def longest_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's longest run of increasing temperatures with a non-mergeable user-defined aggregate."""
    readings_df = measured(stored_readings(spark, data_dir))
    return aggregate_by_key(
        readings_df,
        ["id"],
        ["seq", "temperature"],
        aggregates.longest_increasing_run(),
        order=["seq"],
    )


LONGEST_RISES_SQL = f"""
    WITH steps AS (
        SELECT id, seq, coalesce(temperature <= lag(temperature) OVER (PARTITION BY id ORDER BY seq), true) AS starts
        FROM {MEASURED_SQL}),
    rises AS (
        SELECT id, count(*) AS rise_length, min(seq) AS start_seq, max(seq) AS end_seq
        FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY seq) AS rise FROM steps) GROUP BY id, rise)
    SELECT id, sum(rise_length) OVER (PARTITION BY id)::BIGINT AS cnt, rise_length, start_seq, end_seq
    FROM rises QUALIFY row_number() OVER (PARTITION BY id ORDER BY rise_length DESC, start_seq) = 1"""


def smoothed_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every step of per-sensor exponential smoothing, using a user-defined reduce function on the stream."""
    return run_job_on_table(
        jobs.reduce_temperatures, spark, data_dir, "sensor_readings"
    )


def temperature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's readings per five-degree bin, using a user-defined table aggregate on the stream."""
    return run_job_on_table(
        jobs.keep_aggregate,
        spark,
        data_dir,
        "sensor_readings",
        aggregate=aggregates.histogram(5.0),
    )


TEMPERATURE_HISTOGRAMS_SQL = f"""
    SELECT id, floor(temperature / 5) * 5 + 0 AS band_low, count(*) AS cnt,
        count(*) / sum(count(*)) OVER (PARTITION BY id) AS share
    FROM {MEASURED_SQL} GROUP BY id, band_low"""


def maximum_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming changelog of each sensor's maximum, as deletes and inserts."""
    return run_job_on_table(jobs.track_maxima, spark, data_dir, "sensor_readings")


MAXIMUM_CHANGES_SQL = f"""
    WITH numbers AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND NOT isnan(temperature))
    SELECT * FROM {max_changes_sql("numbers", "seq")}"""


def minimal_top_two_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each sensor's two highest temperatures, omitting no-op updates."""
    return top_two_changelog(
        *_load_in_arrival_order(spark, data_dir), "temperature", "temp", minimal=True
    )


MINIMAL_TOP_TWO_CHANGES_SQL = f"""
    WITH changed AS (SELECT * FROM {top_two_steps_sql(MEASURED_SQL, "seq")} WHERE before IS DISTINCT FROM after)
    SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY is_add, rank)::INT AS step, is_add, id, temp, rank FROM (
        SELECT seq, false AS is_add, id, before AS temp, rank FROM changed WHERE before IS NOT NULL
        UNION ALL SELECT seq, true, id, after, rank FROM changed)"""


def temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's median, 95th and 99th percentiles with a mergeable, bounded-size sketch."""
    estimates = F.percentile_approx(
        "temperature", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [estimates[i].alias(name) for i, name in enumerate(_QUANTILES)]
    return (
        measured(stored_readings(spark, data_dir))
        .groupBy("id")
        .agg(F.count("*").alias("cnt"), *quantile_cols)
    )


def clipped_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's mean after iterative sigma clipping at three standard deviations."""
    readings_df = measured(stored_readings(spark, data_dir))
    return compute_clipped_mean(readings_df, ["id"], "temperature").withColumnRenamed(
        "mean", "avg_temp"
    )


def temperature_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean temperature and assign it to one of five clusters."""
    readings_df = measured(stored_readings(spark, data_dir))
    temperature_sum = FiniteSum(readings_df, "temperature")
    means_df = temperature_sum.summarise(
        temperature_sum.of(readings_df), ["id"], ()
    ).select("id", temperature_sum.mean().alias("avg_temp"))
    return cluster_values(materialize(means_df, "means"), "avg_temp", 5)


def temperature_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last 20% of each sensor's readings with a model trained on the rest."""
    return run_job_on_table(models.train_forecast, spark, data_dir, "sensor_readings")
