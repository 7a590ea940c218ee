"""Event-time jobs on a stream of typed readings.

For jobs whose results wait for the watermark, ``end_of_input`` signals that no more data will arrive
and flushes pending results. Otherwise they remain in the job's state, and rerunning the job resumes it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import DAY, TEN_MINUTES, event_time, window_end_s
from rillwork.jobs.readings import stream_readings
from rillwork.operators.ranking import top_k
from rillwork.operators.readings import measured, filter_timed_readings
from rillwork.operators.scans import FiniteSum
from rillwork.operators.tumbling import aggregate_tumbling_windows, with_window_end
from rillwork.operators.watermarks import LatenessSplit, with_missed_windows
from rillwork.plans.joins import union_by_name
from rillwork.plans.lineage import materialize
from rillwork.sinks.tables import KeyedTable
from rillwork.sources.tables import READINGS_SCHEMA, read_parquet, stream_parquet
from rillwork.streaming.event_time import Progress, run_in_event_time
from rillwork.streaming.keyed import CarriedScanner
from rillwork.streaming.native import upsert_updated_groups
from rillwork.streaming.runner import MicroBatch, Pace, StreamJob

WINDOW = ["id", "window_end"]

_MEAN_COLUMN_NAMES = {
    "mean": "avg_temp",
    "rows_mean": "rows_avg",
    "range_mean": "range_avg",
}

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per window.
_SKETCH_PRECISION = 14


def _write_window_means(
    job: StreamJob,
    source: str,
    delay_s: int,
    end_of_input: bool,
    window_fn: Callable[[Progress], DataFrame],
) -> DataFrame | None:
    def process_batch(event_batch: Progress) -> None:
        windowed_df = window_fn(event_batch)
        metric_cols = [
            name for name in windowed_df.columns if name.endswith(("cnt", "mean"))
        ]
        means = windowed_df.select(
            "seq", "id", event_time("epoch_s").alias("ts"), *metric_cols
        )
        event_batch.batch.append(
            job.table("means"), means.withColumnsRenamed(_MEAN_COLUMN_NAMES)
        )

    run_in_event_time(
        job,
        filter_timed_readings(stream_readings(job, source)),
        "seq",
        delay_s,
        process_batch,
        end_of_input,
    )
    return job.table("means").read()


def stream_mean_by_rows(
    spark: SparkSession,
    source: str,
    output: str,
    preceding: int = 2,
    delay_s: int = 1,
    end_of_input: bool = False,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Append the moving count and mean over each on-time reading and its ``preceding`` rows to ``means``."""
    job = StreamJob(
        spark,
        output,
        "stream_mean_by_rows",
        pace,
        source=source,
        preceding=preceding,
        delay_s=delay_s,
    )
    window_fn = partial(
        Progress.moving_mean_by_rows,
        keys=["id"],
        value="temperature",
        preceding=preceding,
    )
    return _write_window_means(job, source, delay_s, end_of_input, window_fn)


def stream_mean_by_time(
    spark: SparkSession,
    source: str,
    output: str,
    preceding_s: int = 60,
    delay_s: int = 1,
    end_of_input: bool = False,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Append the moving count and mean over the ``preceding_s`` seconds up to each on-time reading to ``means``."""
    job = StreamJob(
        spark,
        output,
        "stream_mean_by_time",
        pace,
        source=source,
        preceding_s=preceding_s,
        delay_s=delay_s,
    )
    window_fn = partial(
        Progress.moving_mean_by_time,
        keys=["id"],
        value="temperature",
        preceding_s=preceding_s,
    )
    return _write_window_means(job, source, delay_s, end_of_input, window_fn)


def stream_cumulative_mean(
    spark: SparkSession,
    source: str,
    output: str,
    delay_s: int = 1,
    end_of_input: bool = False,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Append each sensor's cumulative count and mean of on-time readings to ``means``, for ROWS and RANGE frames."""
    job = StreamJob(
        spark, output, "stream_cumulative_mean", pace, source=source, delay_s=delay_s
    )
    window_fn = partial(Progress.cumulative_mean, keys=["id"], value="temperature")
    return _write_window_means(job, source, delay_s, end_of_input, window_fn)


def collect_late(
    spark: SparkSession, source: str, output: str, delay_s: int = 1, pace: Pace = Pace()
) -> DataFrame | None:
    """Append readings that arrive behind the watermark to ``late``, along with the windows they missed."""
    job = StreamJob(spark, output, "collect_late", pace, source=source, delay_s=delay_s)

    def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
        late_df = Progress.advance(batch, readings, "seq", delay_s).arrivals.late
        batch.append(job.table("late"), with_missed_windows(late_df))

    job.run(
        filter_timed_readings(stream_readings(job, source)).drop("temperature"),
        process_batch,
    )
    return job.table("late").read()


def count_on_time(
    spark: SparkSession,
    source: str,
    output: str,
    size_s: int = TEN_MINUTES,
    delay_s: int = 1,
) -> DataFrame:
    """Write the window counts a stream would emit for stored readings to a table that ``repair_counts`` can correct."""
    counts = KeyedTable(spark, output, WINDOW)
    if counts.exists():
        raise FileExistsError(f"{output} already holds counts")
    lateness_split = LatenessSplit(
        filter_timed_readings(read_parquet(spark, source, READINGS_SCHEMA)).drop(
            "temperature"
        ),
        "seq",
        delay_s,
    )
    windowed_df = with_window_end(
        lateness_split.in_open_windows(size_s), "epoch_s", size_s
    )
    counts.upsert(windowed_df.groupBy(*WINDOW).agg(F.count("*").alias("cnt")), 0)
    return counts.read()


def repair_counts(
    spark: SparkSession, source: str, output: str, size_s: int = TEN_MINUTES
) -> DataFrame:
    """Reconcile the counts in ``output`` against the complete readings and return the corrected windows.

    Counts are overwritten rather than incremented, so the repair is idempotent.
    """
    counts = KeyedTable(spark, output, WINDOW)
    if not counts.exists():
        raise FileNotFoundError(f"{output} holds no counts to repair")
    readings = with_window_end(
        filter_timed_readings(read_parquet(spark, source, READINGS_SCHEMA)),
        "epoch_s",
        size_s,
    )
    combined_df = union_by_name(
        readings.select(*WINDOW, F.lit(1).alias("is_reading")), counts.read()
    )
    comparison_df = combined_df.groupBy(*WINDOW).agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("streamed_cnt"),
        F.count("is_reading").alias("full_cnt"),
    )
    corrections = materialize(
        comparison_df.filter("streamed_cnt != full_cnt"), "corrections"
    )
    if not corrections.isEmpty():
        updates_df = corrections.select(
            *WINDOW,
            F.col("full_cnt").alias("cnt"),
            (F.col("full_cnt") == 0).alias("_gone"),
        )
        counts.upsert(updates_df, counts.next_number(), removed="_gone")
    return corrections


def window_statistics(
    spark: SparkSession,
    source: str,
    output: str,
    size_s: int = TEN_MINUTES,
    delay_s: int = 1,
    end_of_input: bool = False,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Append temperature statistics per sensor and window to ``windows``. Readings for closed windows are dropped."""
    job = StreamJob(
        spark,
        output,
        "window_statistics",
        pace,
        source=source,
        size_s=size_s,
        delay_s=delay_s,
    )

    def process_batch(event_batch: Progress) -> None:
        batch_df = event_batch.arrivals.rows if event_batch.arrivals else None
        aggregator = FiniteSum(
            batch_df,
            "temperature",
            CarriedScanner(event_batch.batch),
            min_temp=F.min,
            max_temp=F.max,
        )
        agg_inputs = {
            "min_temp": F.col("temperature"),
            "max_temp": F.col("temperature"),
            **aggregator.parts,
        }
        # Clamp the mean so that rounding error cannot push it outside [min_temp, max_temp].
        mean = F.least(F.greatest(aggregator.mean(), "min_temp"), "max_temp").alias(
            "avg_temp"
        )
        windows = event_batch.closed_windows(["id"], size_s, agg_inputs, aggregator)
        columns = [*WINDOW, F.col("numbers").alias("cnt"), "min_temp", "max_temp", mean]
        event_batch.batch.append(job.table("windows"), windows.select(*columns))

    run_in_event_time(
        job,
        filter_timed_readings(measured(stream_readings(job, source))),
        "seq",
        delay_s,
        process_batch,
        end_of_input,
    )
    return job.table("windows").read()


def count_per_window(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    time: str,
    size: str = "10 minutes",
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Upsert row counts per key and window into ``counts`` for any stream of Parquet files. Late rows are included."""
    job = StreamJob(
        spark,
        output,
        "count_per_window",
        pace,
        source=source,
        key=key,
        time=time,
        size=size,
    )
    rows = stream_parquet(spark, source, files_per_batch=pace.files_per_batch)
    valid_df = rows.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
    counts = job.keyed_table("counts", [key, "window_end"])
    upsert_updated_groups(
        job,
        aggregate_tumbling_windows(
            valid_df, [key], time, size, F.count("*").alias("cnt")
        ),
        counts,
    )
    return counts.read()


def rank_hottest(
    spark: SparkSession,
    source: str,
    output: str,
    k: int = 10,
    size_s: int = TEN_MINUTES,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Maintain the top ``k`` sensors by maximum temperature for each window in ``leaderboard``.

    A sensor's maximum never decreases, so a sensor that drops out of the top ``k`` can re-enter only with
    a new reading. The stored rankings are therefore the only state required.
    """
    job = StreamJob(
        spark, output, "rank_hottest", pace, source=source, k=k, size_s=size_s
    )
    leaderboard = job.keyed_table("leaderboard", ["window_end"])

    def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
        candidates = union_by_name(readings, batch.look_up(leaderboard, readings))
        max_temps = candidates.groupBy("window_end", "id").agg(
            F.max("max_temp").alias("max_temp")
        )
        ranked_df = top_k(
            max_temps, ["window_end"], [F.desc("max_temp"), F.asc("id")], k
        )
        batch.upsert(
            leaderboard, ranked_df.select("window_end", "rank", "id", "max_temp")
        )

    readings = with_window_end(
        filter_timed_readings(measured(stream_readings(job, source))), "epoch_s", size_s
    )
    job.run(
        readings.select("window_end", "id", F.col("temperature").alias("max_temp")),
        process_batch,
    )
    return leaderboard.read()


def estimate_active_sensors(
    spark: SparkSession, source: str, output: str, pace: Pace = Pace()
) -> DataFrame | None:
    """Estimate distinct sensors per 10 minutes and per day from the 10-minute HyperLogLog sketches in ``sketches``."""
    job = StreamJob(spark, output, "estimate_active_sensors", pace, source=source)
    sketches = job.keyed_table("sketches", ["end_s"])
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("id"), _SKETCH_PRECISION).alias("sketch")
    by_window = filter_timed_readings(stream_readings(job, source)).groupBy(
        window_end_s("epoch_s", TEN_MINUTES).alias("end_s")
    )
    upsert_updated_groups(
        job, by_window.agg(F.count("*").alias("readings"), sketch), sketches
    )
    if not sketches.exists():
        return None

    windows = sketches.read()
    by_day = windows.withColumn("_last_s", F.col("end_s") - 1).groupBy(
        window_end_s("_last_s", DAY).alias("end_s")
    )
    daily_df = by_day.agg(
        F.sum("readings").alias("readings"), F.hll_union_agg("sketch").alias("sketch")
    )
    combined_df = union_by_name(
        windows.withColumn("grain", F.lit("10m")),
        daily_df.withColumn("grain", F.lit("1d")),
    )
    sensor_count = F.least(F.hll_sketch_estimate("sketch"), "readings")
    return combined_df.select(
        "grain",
        event_time("end_s").alias("window_end"),
        "readings",
        sensor_count.alias("sensors"),
    )
