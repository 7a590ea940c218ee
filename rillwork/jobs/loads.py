"""Jobs that load, export and print stored files and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.printing import format_changelog_row, format_row
from rillwork.functions.text import DEFAULT_HASH_FACTOR, scaled_hash
from rillwork.functions.times import event_time_or_null
from rillwork.operators.parsing import STATUS_OK, accepted, check_lines, rejected
from rillwork.operators.readings import filter_non_null_ids
from rillwork.plans.joins import join_on
from rillwork.plans.lineage import cached, materialize
from rillwork.plans.slices import SlicePlan
from rillwork.session import new_scratch_path
from rillwork.sinks.csv import CsvTable
from rillwork.sinks.lines import print_lines, write_lines
from rillwork.sinks.tables import BATCH, Table
from rillwork.sources.csv import register_csv_view
from rillwork.sources.lines import assign_line_ids, read_lines
from rillwork.sources.tables import (
    CHANGES_SCHEMA,
    READINGS_SCHEMA,
    read_parquet,
    stream_parquet,
)
from rillwork.streaming.runner import MicroBatch, Pace, StreamJob


def write_new_dataset(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as Parquet to a path that must not exist yet, and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def select_from_csv(
    spark: SparkSession,
    source: str,
    output: str,
    column: str = "id",
    table: str = "sensor_csv",
    input_format: str = "text",
    strict: bool = False,
) -> DataFrame:
    """Register CSV files of readings as the view ``table`` and write one of its columns to ``selected``.

    Invalid lines are written to ``rejected``, or fail the job if ``strict`` is set.
    """
    lines = read_lines(spark, source, input_format).select("file_name", "line")
    register_csv_view(lines, table, strict=strict)
    selected_df = write_new_dataset(
        spark.table(table).select(column), f"{output}/selected"
    )
    if not strict:
        rejected(check_lines(lines)).write.parquet(f"{output}/rejected")
    return selected_df


def validate_lines(
    spark: SparkSession, source: str, output: str, input_format: str = "text"
) -> dict[str, DataFrame]:
    """Write valid lines to ``readings`` as typed rows, and invalid lines to ``quarantine`` raw, with the rejection reason."""
    with cached(
        check_lines(assign_line_ids(read_lines(spark, source, input_format)))
    ) as checked_lines:
        return {
            "readings": write_new_dataset(
                accepted(checked_lines, "line_id"), f"{output}/readings"
            ),
            "quarantine": write_new_dataset(
                rejected(checked_lines), f"{output}/quarantine"
            ),
        }


def load_clean_files(
    spark: SparkSession, source: str, output: str, input_format: str = "text"
) -> DataFrame:
    """Append files with no invalid lines to ``readings``, and write statistics for every file to ``report``.

    Previously loaded files are identified from the target itself, and each load is atomic. A rerun, even
    after a crash, therefore appends only new or repaired files. If a loaded file now has a different
    line count or an invalid line, the job fails before writing anything.
    """
    target = Table(spark, f"{output}/readings")
    report = Table(spark, f"{output}/report")

    def count_loaded_rows() -> DataFrame | None:
        existing_df = target.read()
        return (
            None
            if existing_df is None
            else existing_df.groupBy("file_name").agg(F.count("*").alias("rows_loaded"))
        )

    with cached(
        check_lines(assign_line_ids(read_lines(spark, source, input_format))).drop(
            "line"
        )
    ) as checked_lines:
        is_invalid = F.col("status") != STATUS_OK
        file_stats = checked_lines.groupBy("file_name").agg(
            F.count("*").alias("line_count"),
            F.count_if(is_invalid).alias("bad_lines"),
            F.min(F.when(is_invalid, F.col("line_id"))).alias("first_bad_line_id"),
        )
        files_to_load, loaded_files = (
            file_stats.filter("bad_lines = 0").select("file_name"),
            count_loaded_rows(),
        )
        if loaded_files is not None:
            changed_file = (
                file_stats.join(loaded_files, "file_name")
                .filter("line_count != rows_loaded OR bad_lines > 0")
                .first()
            )
            if changed_file:
                raise ValueError(
                    f"{changed_file.file_name} has changed since it was loaded"
                )
        # Materialize the file list so Spark knows its size: it is broadcast if small, and shuffled by slice otherwise.
        files_to_load = materialize(
            (
                files_to_load
                if loaded_files is None
                else files_to_load.join(loaded_files, "file_name", "anti")
            ),
            "files",
        )
        if loaded_files is None or not files_to_load.isEmpty():
            slices = SlicePlan.plan(checked_lines, ["file_name"], ["line_id"])
            lines_to_load = join_on(
                slices.assign(checked_lines),
                slices.spread(files_to_load),
                slices.groups,
                "semi",
            )
            target.append(
                accepted(lines_to_load, "line_id", "file_name"), target.next_number()
            )
        report.replace(
            file_stats.join(count_loaded_rows(), "file_name", "left").fillna(
                0, ["rows_loaded"]
            ),
            report.next_number(),
        )
    return report.read()


def export_csv(
    spark: SparkSession, source: str, output: str, if_exists: str = "refuse"
) -> DataFrame:
    """Export stored readings to a headerless CSV table. ``if_exists`` is ``refuse``, ``replace`` or ``append``."""
    target = CsvTable(spark, output, READINGS_SCHEMA)
    target.insert(read_parquet(spark, source), if_exists)
    return target.read()


def format_reading_lines(readings: DataFrame, label: str | None = None) -> DataFrame:
    """Format each reading's id, timestamp and temperature as ``(seq, line)``. Invalid timestamps print as null."""
    timestamped_df = readings.withColumn("ts", event_time_or_null("epoch_s"))
    return timestamped_df.select(
        "seq",
        format_row(timestamped_df, ["id", "ts", "temperature"], label).alias("line"),
    )


def format_changelog_lines(changes: DataFrame, label: str | None = None) -> DataFrame:
    return changes.select(
        "seq", format_changelog_row(changes, ["id", "temperature"], label).alias("line")
    )


def print_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Render stored readings, or a stored changelog, as text files in ``output`` or on standard output."""
    is_changelog = "is_add" in read_parquet(spark, source).columns
    df = read_parquet(
        spark, source, CHANGES_SCHEMA if is_changelog else READINGS_SCHEMA
    )
    lines = (
        format_changelog_lines(df, label)
        if is_changelog
        else format_reading_lines(df, label)
    )
    if output is None:
        print_lines(lines)
    else:
        write_lines(lines, output)
    return lines


def follow_output(
    spark: SparkSession, source: str, label: str | None = None, pace: Pace = Pace()
) -> None:
    """Tail another job's append-only output, printing new rows as text lines.

    Each batch is sorted by all columns from left to right, which puts a changelog in change order.
    """
    job = StreamJob(spark, new_scratch_path(spark, "following"), "follow_output", pace)
    stream_df = stream_parquet(
        spark, source, files_per_batch=pace.files_per_batch
    ).drop(BATCH)

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        if "is_add" in batch_df.columns:
            line = format_changelog_row(
                batch_df,
                batch_df.columns[batch_df.columns.index("is_add") + 1 :],
                label,
                nested=False,
            )
        else:
            line = format_row(batch_df, batch_df.columns, label)
        print_lines(batch_df.orderBy(*batch_df.columns).select(line.alias("line")))

    job.run(stream_df, process_batch)


def shard_readings(
    spark: SparkSession,
    source: str,
    output: str,
    shards: int = 64,
    factor: float = DEFAULT_HASH_FACTOR,
) -> DataFrame:
    """Write readings partitioned by shard, using the scaled hash of the id, and return per-shard counts.

    Rebalancing by shard limits small files while still splitting a skewed shard across many tasks.
    """
    readings = filter_non_null_ids(read_parquet(spark, source, READINGS_SCHEMA))
    sharded_df = readings.withColumn(
        "shard", F.pmod(scaled_hash("id", factor), F.lit(shards))
    )
    written_df = write_new_dataset(
        sharded_df.hint("rebalance", "shard"), output, "shard"
    )
    return written_df.groupBy("shard").agg(
        F.count("*").alias("readings"), F.count_distinct("id").alias("sensors")
    )
