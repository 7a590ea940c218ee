"""Jobs on a stream of typed readings, ``(seq, id, epoch_s, temperature)``. Running one again resumes it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import is_valid_epoch, utc_date
from rillwork.operators import folds
from rillwork.operators.aggregates import exponential_smoothing
from rillwork.operators.changelog import max_changelog
from rillwork.operators.folds import Aggregate
from rillwork.operators.readings import (
    filter_non_null_ids,
    measured,
    filter_timed_readings,
)
from rillwork.operators.replay import get_latest_per_key
from rillwork.plans.joins import join_on, union_by_name
from rillwork.plans.slices import SlicePlan
from rillwork.sources.tables import (
    READINGS_SCHEMA,
    SNAPSHOT_SCHEMA,
    read_parquet,
    stream_parquet,
)
from rillwork.streaming.keyed import (
    CarriedScanner,
    compute_aggregate_changelog,
    running_reduce,
    upsert_aggregate,
)
from rillwork.streaming.native import (
    append_files,
    append_deduplicated,
    upsert_updated_groups,
)
from rillwork.streaming.runner import MicroBatch, Pace, StreamJob

# Table version of a job's initial snapshot, written before its first batch.
STARTING_VERSION = -1


def stream_readings(job: StreamJob, source: str) -> DataFrame:
    return stream_parquet(job.spark, source, READINGS_SCHEMA, job.pace.files_per_batch)


def count_ordered_batch(batch: MicroBatch, readings: DataFrame) -> int:
    """Count a batch that must follow earlier batches in ``seq`` order, caching its few columns for later passes."""
    return batch.measure(batch.keep(readings), "seq")["rows"]


def _plan_slices_by_seq(batch: MicroBatch, readings: DataFrame) -> SlicePlan:
    return SlicePlan.plan(
        readings, ["id"], ["seq"], count_ordered_batch(batch, readings)
    )


def archive_by_day(
    spark: SparkSession, source: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Append every reading to ``archive``, partitioned by UTC date or ``unknown``, and return per-day statistics."""
    job = StreamJob(spark, output, "archive_by_day", pace, source=source)
    event_day = F.when(
        is_valid_epoch("epoch_s"), utc_date("epoch_s").cast("string")
    ).otherwise("unknown")
    archive = append_files(
        job,
        stream_readings(job, source).withColumn("event_day", event_day),
        "archive",
        ["event_day"],
    )
    return archive.groupBy("event_day").agg(
        F.count("*").alias("readings"),
        F.count_distinct("id").alias("sensors"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )


def drop_retransmissions(
    spark: SparkSession, source: str, output: str, pace: Pace = Pace()
) -> DataFrame | None:
    """Deduplicate on all columns except ``seq`` and append each first occurrence to ``readings``."""
    job = StreamJob(spark, output, "drop_retransmissions", pace, source=source)
    append_deduplicated(job, stream_readings(job, source), "seq", job.table("readings"))
    return job.table("readings").read()


def upsert_latest(
    spark: SparkSession, source: str, output: str, snapshot: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert each sensor's latest reading into ``latest``, which is initialized from ``snapshot``.

    A reading replaces the stored row only if its ``(epoch_s, seq)`` is greater, so late and replayed
    readings are ignored. ``action`` records how each row differs from the snapshot.
    """
    job = StreamJob(
        spark, output, "upsert_latest", pace, source=source, snapshot=snapshot
    )
    latest_table = job.keyed_table("latest", ["id"])
    if not latest_table.exists():
        default_columns = {"seq": F.lit(None).cast("bigint"), "action": F.lit("kept")}
        latest_table.upsert(
            read_parquet(spark, snapshot, SNAPSHOT_SCHEMA).withColumns(default_columns),
            STARTING_VERSION,
        )

    def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
        existing_df = batch.stored(latest_table).select(
            "id", F.struct("epoch_s", "seq").alias("_age"), "action"
        )
        latest_readings = join_on(
            get_latest_per_key(readings, ["id"], ["epoch_s", "seq"]),
            existing_df,
            ["id"],
            "left",
        )
        updates_df = latest_readings.filter(
            F.col("_age").isNull() | (F.struct("epoch_s", "seq") > F.col("_age"))
        )
        action = F.when(F.col("action").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        batch.upsert(
            latest_table,
            updates_df.select(
                "id", "epoch_s", "temperature", "seq", action.alias("action")
            ),
        )

    job.run(
        filter_timed_readings(measured(stream_readings(job, source))), process_batch
    )
    return latest_table.read()


def keep_maxima(
    spark: SparkSession, source: str, output: str, pace: Pace = Pace()
) -> DataFrame | None:
    """Upsert each id's maximum temperature into ``maxima``, ignoring null and NaN."""
    job = StreamJob(spark, output, "keep_maxima", pace, source=source)
    non_nan_temperature = F.when(~F.isnan("temperature"), F.col("temperature"))
    maxima_table = job.keyed_table("maxima", ["id"])
    upsert_updated_groups(
        job,
        stream_readings(job, source)
        .groupBy("id")
        .agg(F.max(non_nan_temperature).alias("max_temp")),
        maxima_table,
    )
    return maxima_table.read()


def track_maxima(
    spark: SparkSession, source: str, output: str, pace: Pace = Pace()
) -> DataFrame | None:
    """Append each change in a sensor's maximum temperature to ``changes``, as a delete and an insert."""
    job = StreamJob(spark, output, "track_maxima", pace, source=source)

    def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
        slices = _plan_slices_by_seq(batch, readings)
        changes = max_changelog(
            readings, slices, "temperature", "max_temp", CarriedScanner(batch)
        )
        batch.append(job.table("changes"), changes)

    job.run(
        filter_non_null_ids(stream_readings(job, source)).drop("epoch_s"), process_batch
    )
    return job.table("changes").read()


def reduce_temperatures(
    spark: SparkSession,
    source: str,
    output: str,
    function: Callable[[float, float], float] = exponential_smoothing(),
    name: str = "smoothed",
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Reduce each sensor's readings with ``function(acc, temperature)``, appending every running result to ``steps``.

    ``function`` defaults to exponential smoothing. ``name`` is the name of the result column.
    """
    job = StreamJob(
        spark, output, "reduce_temperatures", pace, source=source, column=name
    )

    def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
        reduced_df = running_reduce(
            batch,
            readings,
            _plan_slices_by_seq(batch, readings),
            "temperature",
            function,
        )
        batch.append(
            job.table("steps"),
            reduced_df.select("seq", "id", F.col("temperature").alias(name)),
        )

    job.run(measured(stream_readings(job, source)).drop("epoch_s"), process_batch)
    return job.table("steps").read()


def keep_aggregate(
    spark: SparkSession,
    source: str,
    output: str,
    aggregate: Aggregate,
    columns: Sequence[str] = ("temperature",),
    ordered: bool = False,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Upsert a user-defined aggregate per sensor into ``results``, using only readings with a finite temperature.

    The aggregate receives ``columns``, in ``seq`` order if ``ordered`` is set or it has no merge function.
    """
    job = StreamJob(
        spark,
        output,
        "keep_aggregate",
        pace,
        source=source,
        schema=aggregate.schema,
        columns=columns,
    )
    results_table = job.keyed_table("results", ["id"])
    order_by = ["seq"] if ordered or aggregate.merge is None else []

    def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
        row_count = count_ordered_batch(batch, readings) if order_by else None
        slices = folds.plan_aggregate_slices(
            aggregate, readings, ["id"], order_by, row_count
        )
        upsert_aggregate(batch, results_table, readings, slices, columns, aggregate)

    job.run(
        measured(stream_readings(job, source)).select(
            *dict.fromkeys(["id", *order_by, *columns])
        ),
        process_batch,
    )
    return results_table.read()


def track_aggregate(
    spark: SparkSession,
    source: str,
    output: str,
    aggregate: Aggregate,
    columns: Sequence[str] = ("temperature",),
    emit_unchanged: bool = False,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Append the changelog of a user-defined aggregate per sensor to ``changes``, evaluated after each reading."""
    settings = {
        "source": source,
        "schema": aggregate.schema,
        "columns": columns,
        "emit_unchanged": emit_unchanged,
    }
    job = StreamJob(spark, output, "track_aggregate", pace, **settings)

    def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
        slices = folds.plan_aggregate_slices(
            aggregate, readings, ["id"], ["seq"], count_ordered_batch(batch, readings)
        )
        changes = compute_aggregate_changelog(
            batch, readings, slices, columns, aggregate, emit_unchanged
        )
        batch.append(job.table("changes"), changes)

    job.run(
        measured(stream_readings(job, source)).select(
            *dict.fromkeys(["id", "seq", *columns])
        ),
        process_batch,
    )
    return job.table("changes").read()


def track_aggregates(
    spark: SparkSession,
    source: str,
    output: str,
    aggregates: Mapping[str, Aggregate],
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Append the changelogs of several temperature aggregates to ``changes``, labeled by ``agg_name``."""
    schemas = {name: aggregate.schema for name, aggregate in aggregates.items()}
    job = StreamJob(
        spark, output, "track_aggregates", pace, source=source, schemas=schemas
    )

    def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
        row_count = count_ordered_batch(batch, readings)
        changelogs = []
        for index, (name, aggregate) in enumerate(aggregates.items()):
            slices = folds.plan_aggregate_slices(
                aggregate, readings, ["id"], ["seq"], row_count
            )
            changes = compute_aggregate_changelog(
                batch,
                readings,
                slices,
                ["temperature"],
                aggregate,
                name=f"aggregate{index}",
            )
            changelogs.append(changes.select(F.lit(name).alias("agg_name"), "*"))
        batch.append(job.table("changes"), union_by_name(*changelogs))

    job.run(measured(stream_readings(job, source)).drop("epoch_s"), process_batch)
    return job.table("changes").read()
