"""Jobs on a stream of raw sensor lines, ``id,epoch_s,temperature``.

All of them read text files or a Parquet table of lines. Invalid lines go to ``rejected`` under the
output folder, or stop the job if it is ``strict``. Running a job again resumes it. Each also offers
its parsed input as the streaming view ``readings``, for the caller's own SQL.

Jobs that depend on the order of lines expect each batch to follow the one before. Given a ``lag``,
line ids may instead interleave by that much (see ``streaming.reorder``); ``end_of_input`` then
releases the lines that still wait.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.catalog import register_scaled_hash, register_split_udtf
from rillwork.functions.sql import quoted
from rillwork.functions.text import DEFAULT_HASH_FACTOR, scaled_hash
from rillwork.functions.times import (
    TEN_MINUTES,
    TEN_SECONDS,
    event_time,
    is_valid_epoch,
)
from rillwork.operators.changelog import (
    max_changelog,
    mean_changelog,
    top_two_changelog,
)
from rillwork.operators.folds import Aggregate, plan_aggregate_slices
from rillwork.operators.lateral import join_lateral, explode_tokens
from rillwork.operators.parsing import parse_lines
from rillwork.operators.readings import with_event_time
from rillwork.operators.scans import sums
from rillwork.operators.watermarks import WATERMARK, with_watermark
from rillwork.plans.slices import SlicePlan
from rillwork.sinks.csv import CsvTable
from rillwork.sources.lines import has_line_ids, stream_lines
from rillwork.streaming.event_time import Progress
from rillwork.streaming.intake import ingest_readings
from rillwork.streaming.keyed import CarriedScanner, compute_aggregate_changelog
from rillwork.streaming.reorder import OVERDUE_TABLE, ReorderBuffer
from rillwork.streaming.runner import MicroBatch, Pace, StreamJob

VIEW = "readings"
EXPORT_SCHEMA = "id STRING, temperature DOUBLE"

_SENSOR_FILTER_SQL = f"SELECT line_id, id, temperature FROM {VIEW} WHERE id = :sensor"


def run_line_stream(
    job: StreamJob,
    source: str,
    input_format: str,
    strict: bool,
    process_batch: Callable[[MicroBatch, DataFrame, int | None], None],
    ordered: bool,
    shape: Callable[[DataFrame], DataFrame] = lambda readings: readings,
    lag: int | None = None,
    end_of_input: bool = False,
    finalize: Callable[[MicroBatch, DataFrame | None], None] | None = None,
    wanted: Column | None = None,
) -> None:
    """Register each batch's readings as ``VIEW`` and pass them to ``process_batch`` with their row count, if known.

    At ``end_of_input``, readings still buffered due to ``lag`` go to ``finalize`` if given, or else to ``process_batch``.
    A job that isn't ``ordered`` can pass a ``wanted`` predicate so that non-matching readings are never retained.
    """
    lines = stream_lines(job.spark, source, input_format, job.pace.files_per_batch)
    view_lines = (
        lines.select("line_id", "line") if has_line_ids(lines) else lines.select("line")
    )
    shape(parse_lines(view_lines, strict=strict)).createOrReplaceTempView(VIEW)
    buffer = (
        ReorderBuffer("line_id", lag)
        if lag is not None and has_line_ids(lines)
        else None
    )

    def register_view(readings: DataFrame) -> DataFrame:
        (readings := shape(readings)).createOrReplaceTempView(VIEW)
        return readings

    def on_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        readings, row_count = ingest_readings(
            batch, batch_df, strict, ordered, buffer, wanted
        )
        process_batch(batch, register_view(readings), row_count)

    def on_end(batch: MicroBatch) -> None:
        buffered_df = register_view(buffer.waiting(batch)) if buffer else None
        if finalize:
            finalize(batch, buffered_df)
        elif buffer:
            process_batch(batch, buffered_df, None)

    job.run(lines, on_batch, closing=on_end if end_of_input else None)


def _plan_sensor_slices(readings: DataFrame, row_count: int | None) -> SlicePlan:
    return SlicePlan.plan(readings, ["id"], ["line_id"], row_count)


def load_readings(
    spark: SparkSession,
    source: str,
    output: str,
    input_format: str = "text",
    strict: bool = False,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Append every valid line to the typed table ``readings``."""
    job = StreamJob(spark, output, "load_readings", pace, source=source)

    def process_batch(
        batch: MicroBatch, readings: DataFrame, row_count: int | None
    ) -> None:
        batch.append(job.table("readings"), batch.spark.sql(f"SELECT * FROM {VIEW}"))

    run_line_stream(job, source, input_format, strict, process_batch, ordered=False)
    return job.table("readings").read()


def merge_overlapping_files(
    spark: SparkSession,
    source: str,
    output: str,
    lag: int,
    delay_s: int = 1,
    end_of_input: bool = False,
    strict: bool = False,
    pace: Pace = Pace(),
) -> dict[str, DataFrame | None]:
    """Merge gateway files whose line ids interleave within ``lag`` into one ordered, watermarked stream, ``merged``.

    The input is Parquet, and all rows of a ``file_name`` must arrive together. A reading with a valid
    timestamp is appended once no line within the lag can still precede it, along with its per-sensor
    row number and the watermark in effect at that row. Readings that exceed the lag go to ``overdue``.
    ``end_of_input`` signals that no more data will arrive and flushes the remaining buffered readings.
    """
    job = StreamJob(
        spark,
        output,
        "merge_overlapping_files",
        pace,
        source=source,
        lag=lag,
        delay_s=delay_s,
    )

    def process_batch(
        batch: MicroBatch, released_df: DataFrame, row_count: int | None
    ) -> None:
        readings = batch.keep(released_df.filter(is_valid_epoch("epoch_s")))
        latest_s = batch.marks.get("latest_s")
        batch_stats = batch.measure(
            readings, "line_id", latest_s=F.greatest(F.max("epoch_s"), F.lit(latest_s))
        )
        batch.marks["latest_s"] = batch_stats["latest_s"]
        watermarked_df = batch.keep(
            with_watermark(readings, "line_id", delay_s, latest_s)
        ).selectExpr("*", "1L AS reading_no")
        numbered_df = CarriedScanner(batch).running(
            watermarked_df,
            _plan_sensor_slices(readings, batch_stats["rows"]),
            sums("reading_no"),
        )
        batch.append(
            job.table("merged"),
            numbered_df.select(*readings.columns, "reading_no", WATERMARK),
        )

    run_line_stream(
        job,
        source,
        "parquet",
        strict,
        process_batch,
        ordered=True,
        lag=lag,
        end_of_input=end_of_input,
    )
    return {name: job.table(name).read() for name in ("merged", OVERDUE_TABLE)}


def export_sensor(
    spark: SparkSession,
    source: str,
    output: str,
    sensor: str = "sensor_1",
    input_format: str = "text",
    strict: bool = False,
    pace: Pace = Pace(),
) -> DataFrame:
    """Insert one sensor's temperatures into the headerless CSV table ``csv``."""
    job = StreamJob(spark, output, "export_sensor", pace, source=source, sensor=sensor)
    target = CsvTable(spark, job.folder.location("csv"), EXPORT_SCHEMA)

    def process_batch(
        batch: MicroBatch, readings: DataFrame, row_count: int | None
    ) -> None:
        batch.append(
            target,
            batch.spark.sql(_SENSOR_FILTER_SQL, args={"sensor": sensor}).drop(
                "line_id"
            ),
        )

    run_line_stream(
        job,
        source,
        input_format,
        strict,
        process_batch,
        ordered=False,
        wanted=F.col("id") == sensor,
    )
    return target.read()


def filter_and_track_maxima(
    spark: SparkSession,
    source: str,
    output: str,
    sensor: str = "sensor_1",
    input_format: str = "text",
    strict: bool = False,
    pace: Pace = Pace(),
    lag: int | None = None,
    end_of_input: bool = False,
) -> dict[str, DataFrame | None]:
    """From a single input, append one sensor's readings to ``filter`` and each sensor's new maxima to ``max``."""
    job = StreamJob(
        spark,
        output,
        "filter_and_track_maxima",
        pace,
        source=source,
        sensor=sensor,
        lag=lag,
    )

    def process_batch(
        batch: MicroBatch, readings: DataFrame, row_count: int | None
    ) -> None:
        slices = _plan_sensor_slices(readings, row_count)
        changes = max_changelog(
            readings, slices, "temperature", "temperature", CarriedScanner(batch)
        )
        batch.append(
            job.table("filter"),
            batch.spark.sql(_SENSOR_FILTER_SQL, args={"sensor": sensor}),
        )
        batch.append(
            job.table("max"),
            changes.filter("is_add").select("line_id", "id", "temperature"),
        )

    run_line_stream(
        job,
        source,
        input_format,
        strict,
        process_batch,
        ordered=True,
        lag=lag,
        end_of_input=end_of_input,
    )
    return {name: job.table(name).read() for name in ("filter", "max")}


def window_readings(
    spark: SparkSession,
    source: str,
    output: str,
    delay_s: int = 1,
    preceding: int = 2,
    end_of_input: bool = False,
    input_format: str = "text",
    strict: bool = False,
    pace: Pace = Pace(),
    lag: int | None = None,
) -> dict[str, DataFrame | None]:
    """Compute 10-minute and 10-second tumbling window counts, and a moving average, in event time.

    The outputs are ``tumble_10m``, ``tumble_10s`` and ``moving_mean``. A result is emitted once the
    watermark, ``delay_s`` behind the maximum event time, has passed it. ``end_of_input`` signals that
    no more data will arrive and closes the remaining windows.
    """
    settings = {
        "source": source,
        "delay_s": delay_s,
        "preceding": preceding,
        "lag": lag,
    }
    job = StreamJob(spark, output, "window_readings", pace, **settings)
    window_sizes = {"tumble_10m": TEN_MINUTES, "tumble_10s": TEN_SECONDS}

    def emit_results(event_batch: Progress) -> None:
        for name, size_s in window_sizes.items():
            event_batch.batch.append(
                job.table(name), event_batch.closed_windows(["id"], size_s)
            )
        moving_means = event_batch.moving_mean_by_rows(["id"], "temperature", preceding)
        columns = [
            "id",
            event_time("epoch_s").alias("ts"),
            "line_id",
            "cnt",
            F.col("mean").alias("avg_temp"),
        ]
        event_batch.batch.append(
            job.table("moving_mean"), moving_means.select(*columns)
        )

    def advance_watermark(batch: MicroBatch) -> Progress:
        return Progress.advance(
            batch,
            batch.spark.table(VIEW).drop("ts"),
            "line_id",
            delay_s,
            check_order=False,
        )

    def process_batch(
        batch: MicroBatch, readings: DataFrame, row_count: int | None
    ) -> None:
        emit_results(advance_watermark(batch))

    def flush_windows(batch: MicroBatch, buffered_df: DataFrame | None) -> None:
        emit_results(
            Progress.end(
                batch,
                "line_id",
                None if buffered_df is None else advance_watermark(batch).arrivals,
            )
        )

    run_line_stream(
        job,
        source,
        input_format,
        strict,
        process_batch,
        True,
        with_event_time,
        lag,
        end_of_input,
        flush_windows,
    )
    return {name: job.table(name).read() for name in (*window_sizes, "moving_mean")}


def hash_ids(
    spark: SparkSession,
    source: str,
    output: str,
    factor: float = DEFAULT_HASH_FACTOR,
    function: str | Callable[[Column], Column] | None = None,
    via_sql: bool = False,
    input_format: str = "text",
    strict: bool = False,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Append ``id_hash``, the scaled hash of the id, to ``hashes`` for each reading with a valid timestamp.

    ``function`` overrides the default hash with a column function, a UDF, or the name of a
    registered function. ``via_sql`` registers the default hash as a SQL function and calls it by name.
    """
    job = StreamJob(spark, output, "hash_ids", pace, source=source, factor=factor)
    if function is None and via_sql:
        function = "scaled_hash"
        register_scaled_hash(spark, function, factor)

    def process_batch(
        batch: MicroBatch, readings: DataFrame, row_count: int | None
    ) -> None:
        if isinstance(function, str):
            hashes = batch.spark.sql(
                f"SELECT line_id, id, ts, {quoted(function)}(id) AS id_hash FROM {VIEW}"
            )
        else:
            id_hash = function(F.col("id")) if function else scaled_hash("id", factor)
            hashes = readings.select("line_id", "id", "ts", id_hash.alias("id_hash"))
        batch.append(job.table("hashes"), hashes)

    run_line_stream(
        job,
        source,
        input_format,
        strict,
        process_batch,
        ordered=False,
        shape=with_event_time,
    )
    return job.table("hashes").read()


def split_ids(
    spark: SparkSession,
    source: str,
    output: str,
    separator: str = "_",
    via_sql: bool = False,
    input_format: str = "text",
    strict: bool = False,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Split the id of each reading with a valid timestamp and append one row per token to ``pieces``.

    ``separator`` is a regular expression. ``via_sql`` registers a UDTF and calls it by name in a lateral join.
    """
    job = StreamJob(
        spark, output, "split_ids", pace, source=source, separator=separator
    )
    if via_sql:
        register_split_udtf(spark, "split_pieces", separator)

    def process_batch(
        batch: MicroBatch, readings: DataFrame, row_count: int | None
    ) -> None:
        tokens_df = (
            join_lateral(readings, "split_pieces", "id")
            if via_sql
            else explode_tokens(readings, "id", separator)
        )
        batch.append(
            job.table("pieces"),
            tokens_df.select("line_id", "pos", "id", "ts", "word", "length"),
        )

    run_line_stream(
        job,
        source,
        input_format,
        strict,
        process_batch,
        ordered=False,
        shape=with_event_time,
    )
    return job.table("pieces").read()


def track_means(
    spark: SparkSession,
    source: str,
    output: str,
    input_format: str = "text",
    strict: bool = False,
    pace: Pace = Pace(),
    lag: int | None = None,
    end_of_input: bool = False,
) -> DataFrame | None:
    """Append each change in a sensor's mean temperature to ``changes``, as a delete and an insert."""
    job = StreamJob(spark, output, "track_means", pace, source=source, lag=lag)

    def process_batch(
        batch: MicroBatch, readings: DataFrame, row_count: int | None
    ) -> None:
        slices = _plan_sensor_slices(readings, row_count)
        changes = mean_changelog(
            readings, slices, "temperature", "avg_temp", CarriedScanner(batch)
        )
        batch.append(job.table("changes"), changes)

    run_line_stream(
        job,
        source,
        input_format,
        strict,
        process_batch,
        ordered=True,
        lag=lag,
        end_of_input=end_of_input,
    )
    return job.table("changes").read()


def track_top_two(
    spark: SparkSession,
    source: str,
    output: str,
    minimal: bool = False,
    input_format: str = "text",
    strict: bool = False,
    pace: Pace = Pace(),
    lag: int | None = None,
    end_of_input: bool = False,
) -> DataFrame | None:
    """Append the changelog of each sensor's two highest temperatures to ``changes``.

    By default, every reading deletes and reinserts both ranks. With ``minimal``, only actual changes are emitted.
    """
    job = StreamJob(
        spark, output, "track_top_two", pace, source=source, minimal=minimal, lag=lag
    )

    def process_batch(
        batch: MicroBatch, readings: DataFrame, row_count: int | None
    ) -> None:
        slices = _plan_sensor_slices(readings, row_count)
        changes = top_two_changelog(
            readings, slices, "temperature", "temp", minimal, CarriedScanner(batch)
        )
        batch.append(job.table("changes"), changes)

    run_line_stream(
        job,
        source,
        input_format,
        strict,
        process_batch,
        ordered=True,
        lag=lag,
        end_of_input=end_of_input,
    )
    return job.table("changes").read()


def track_line_aggregate(
    spark: SparkSession,
    source: str,
    output: str,
    aggregate: Aggregate,
    columns: Sequence[str] = ("temperature",),
    emit_unchanged: bool = False,
    input_format: str = "text",
    strict: bool = False,
    pace: Pace = Pace(),
    lag: int | None = None,
    end_of_input: bool = False,
) -> DataFrame | None:
    """Append the changelog of a user-defined aggregate or table aggregate per sensor to ``changes``.

    ``track_means`` and ``track_top_two`` are specialized versions that run entirely in the JVM.
    """
    settings = {
        "source": source,
        "schema": aggregate.schema,
        "columns": columns,
        "emit_unchanged": emit_unchanged,
    }
    job = StreamJob(spark, output, "track_line_aggregate", pace, lag=lag, **settings)

    def process_batch(
        batch: MicroBatch, readings: DataFrame, row_count: int | None
    ) -> None:
        slices = plan_aggregate_slices(
            aggregate, readings, ["id"], ["line_id"], row_count
        )
        changes = compute_aggregate_changelog(
            batch, readings, slices, columns, aggregate, emit_unchanged
        )
        batch.append(job.table("changes"), changes)

    run_line_stream(
        job,
        source,
        input_format,
        strict,
        process_batch,
        ordered=True,
        lag=lag,
        end_of_input=end_of_input,
    )
    return job.table("changes").read()
