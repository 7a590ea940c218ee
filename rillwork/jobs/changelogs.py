"""Jobs that consume a changelog, ``(seq, is_add, id, temperature)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.numbers import band_low, is_finite
from rillwork.jobs.loads import write_new_dataset
from rillwork.jobs.readings import STARTING_VERSION
from rillwork.operators import replay
from rillwork.operators.readings import filter_non_null_ids
from rillwork.plans.joins import join_on
from rillwork.plans.lineage import cached
from rillwork.plans.slices import SlicePlan
from rillwork.sources.tables import (
    CHANGES_SCHEMA,
    SNAPSHOT_SCHEMA,
    read_parquet,
    stream_parquet,
)
from rillwork.streaming.keyed import CarriedScanner
from rillwork.streaming.native import append_files
from rillwork.streaming.runner import MicroBatch, Pace, StreamJob

ROW_COLUMNS = ["id", "temperature"]


def _read_changelog_stream(job: StreamJob, source: str) -> DataFrame:
    return stream_parquet(job.spark, source, CHANGES_SCHEMA, job.pace.files_per_batch)


def forward_inserts(
    spark: SparkSession, source: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Append a changelog's inserts to ``inserts``, for append-only consumers."""
    job = StreamJob(spark, output, "forward_inserts", pace, source=source)
    return append_files(
        job, replay.filter_inserts(_read_changelog_stream(job, source)), "inserts"
    )


def materialize(
    spark: SparkSession, source: str, output: str, pace: Pace = Pace()
) -> DataFrame | None:
    """Materialize a changelog into ``table``, storing each live row with its multiplicity in ``copies``."""
    job = StreamJob(spark, output, "materialize", pace, source=source)
    table = job.keyed_table("table", ROW_COLUMNS)

    def process_batch(batch: MicroBatch, changes: DataFrame) -> None:
        slices = SlicePlan.plan(
            changes, ROW_COLUMNS, ["seq"], batch.measure(changes, "seq")["rows"]
        )
        copy_counts = replay.live_copies(changes, slices, batch.look_up(table, changes))
        batch.upsert(
            table,
            copy_counts.withColumn("_gone", F.col("copies") == 0),
            removed="_gone",
        )

    job.run(_read_changelog_stream(job, source), process_batch)
    return table.read()


def apply_upserts(
    spark: SparkSession, source: str, output: str, snapshot: str, pace: Pace = Pace()
) -> DataFrame:
    """Apply a changelog to ``table``, initialized from ``snapshot``, as upserts and deletes by id.

    Deleted ids are retained as tombstones with ``is_live`` set to false. Tracking ``last_seq`` per id
    prevents replayed or out-of-order changes from overwriting newer ones. Returns the live rows.
    """
    job = StreamJob(
        spark, output, "apply_upserts", pace, source=source, snapshot=snapshot
    )
    table = job.keyed_table("table", ["id"])
    if not table.exists():
        default_columns = {
            "last_seq": F.lit(None).cast("bigint"),
            "is_live": F.lit(True),
        }
        table.upsert(
            read_parquet(spark, snapshot, SNAPSHOT_SCHEMA)
            .select(*ROW_COLUMNS)
            .withColumns(default_columns),
            STARTING_VERSION,
        )

    def process_batch(batch: MicroBatch, changes: DataFrame) -> None:
        existing_df = batch.stored(table).select("id", "last_seq")
        latest_changes = join_on(
            replay.get_latest_per_key(changes, ["id"], ["seq"]),
            existing_df,
            ["id"],
            "left",
        )
        updates_df = latest_changes.filter(
            F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
        )
        batch.upsert(
            table,
            updates_df.select(
                *ROW_COLUMNS,
                F.col("seq").alias("last_seq"),
                F.col("is_add").alias("is_live"),
            ),
        )

    job.run(filter_non_null_ids(_read_changelog_stream(job, source)), process_batch)
    return table.read().filter("is_live").drop("is_live")


def total_bands(
    spark: SparkSession,
    source: str,
    output: str,
    width: float = 10.0,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """For each change, append the running net row count of its temperature band to ``totals``."""
    job = StreamJob(spark, output, "total_bands", pace, source=source, width=width)

    def process_batch(batch: MicroBatch, changes: DataFrame) -> None:
        slices = SlicePlan.plan(
            changes, ["band_low"], ["seq"], batch.measure(changes, "seq")["rows"]
        )
        batch.append(
            job.table("totals"),
            replay.net_rows(changes, slices, CarriedScanner(batch)).drop("is_add"),
        )

    finite_changes = _read_changelog_stream(job, source).filter(
        is_finite("temperature")
    )
    job.run(
        finite_changes.select(
            "seq", "is_add", band_low("temperature", width).alias("band_low")
        ),
        process_batch,
    )
    return job.table("totals").read()


def write_history(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the validity interval of each inserted row, to support point-in-time queries."""
    changes = read_parquet(spark, source, CHANGES_SCHEMA)
    return write_new_dataset(
        replay.build_validity_intervals(
            changes, SlicePlan.plan(changes, ROW_COLUMNS, ["seq"])
        ),
        output,
    )


def read_history(spark: SparkSession, source: str, points: Sequence[int]) -> DataFrame:
    """Return the live rows as of each sequence number in ``points``, from the output of ``write_history``."""
    return replay.snapshots_as_of(read_parquet(spark, source), points)


def audit(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write per-id changelog consistency checks to ``report`` and unmatched deletes to ``orphans``."""
    changes = read_parquet(spark, source, CHANGES_SCHEMA)
    row_count = changes.count()
    with cached(
        replay.with_effects(
            changes, SlicePlan.plan(changes, ROW_COLUMNS, ["seq"], row_count)
        ).drop("copy")
    ) as effects:
        effects.filter("effect = 0").select(*changes.columns).write.parquet(
            f"{output}/orphans"
        )
        return write_new_dataset(
            replay.check_changelog_consistency(
                effects, SlicePlan.plan(changes, ["id"], ["seq"], row_count)
            ),
            f"{output}/report",
        )
