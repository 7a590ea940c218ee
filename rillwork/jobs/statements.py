"""Jobs that run user-supplied SQL on a stream.

Structured Streaming does not support OVER, never emits retractions, determines lateness per micro-batch,
and reads its source once per query. These jobs manage the group, window and frame state of any number of
statements themselves, and delegate expression evaluation to Spark. Statements that cannot be maintained
correctly are rejected before the job starts. Rerunning a job resumes it.

Readings are exposed as the ``readings`` view: ``seq`` or ``line_id``, ``id``, ``epoch_s``, ``temperature`` and ``ts``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted
from rillwork.functions.times import event_time_or_null
from rillwork.jobs.sensor_streams import VIEW, run_line_stream
from rillwork.operators.framed import FramedRows
from rillwork.operators.parsing import READING_SCHEMA
from rillwork.operators.readings import filter_timed_readings, with_event_time
from rillwork.plans.statements import Kind, Statement, UnsupportedStatement
from rillwork.sources.tables import READINGS_SCHEMA, stream_parquet
from rillwork.streaming.intake import REJECTED_TABLE
from rillwork.streaming.native import write_changelog, write_group_changelog
from rillwork.streaming.reorder import OVERDUE_TABLE, ReorderBuffer
from rillwork.streaming.runner import MicroBatch, Pace, StreamJob
from rillwork.streaming.statements import NamedStream, StatementSet

Outputs = dict[str, DataFrame | None]


def _with_event_time(readings: DataFrame) -> DataFrame:
    return readings.withColumn("ts", event_time_or_null("epoch_s"))


def _make_readings_stream(order: str, delay_s: float) -> NamedStream:
    return NamedStream(VIEW, order, "ts", delay_s, seconds="epoch_s")


def _run(
    rows: DataFrame, statement_set: StatementSet, job: StreamJob, end_of_input: bool
) -> Outputs:
    job.run(
        statement_set.pruned(rows),
        statement_set.deliver,
        closing=statement_set.close if end_of_input else None,
    )
    return {name: job.table(name).read() for name in statement_set.statements}


def _run_with_reorder_buffer(
    rows: DataFrame,
    statement_set: StatementSet,
    buffer: ReorderBuffer,
    job: StreamJob,
    end_of_input: bool,
) -> Outputs:
    """Run the statements through a reorder buffer. Rows are buffered as structs to avoid column name collisions."""
    name = statement_set.stream.name
    order = statement_set.stream.order
    position = F.coalesce(
        F.col(quoted(order)).cast("long"),
        F.raise_error(f"a row of {name} has no {order}"),
    )
    buffer_cols = [
        position.alias(buffer.order),
        F.input_file_name().alias(buffer.file),
        F.struct("*").alias("row"),
    ]

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        statement_set.deliver(
            batch,
            buffer.released(batch, buffer.judged(batch, batch.keep(batch_df))).select(
                "row.*"
            ),
        )

    def flush_buffer(batch: MicroBatch) -> None:
        statement_set.close(batch, buffer.waiting(batch).select("row.*"))

    job.run(
        rows.select(*buffer_cols),
        process_batch,
        closing=flush_buffer if end_of_input else None,
    )
    return {
        table_name: job.table(table_name).read()
        for table_name in (*statement_set.statements, OVERDUE_TABLE)
    }


def run_statements(
    rows: DataFrame,
    stream: NamedStream,
    output: str,
    statements: Mapping[str, str],
    end_of_input: bool = False,
    pace: Pace = Pace(),
) -> Outputs:
    """Run named statements in one pass over a streaming DataFrame, writing each to its own table under ``output``.

    Each table is named after its statement. A statement without aggregates appends its rows immediately.
    One that groups by ``window(time, length)`` appends each window when the watermark closes it, and one
    with OVER aggregates appends one final row per on-time row. Any other grouped statement appends a per-row
    changelog of deletes and inserts, as does a statement that references such a result by name.

    ``end_of_input`` signals that no more data will arrive and flushes all pending results.
    """
    statement_set = StatementSet(rows, stream, statements)
    settings = {
        "schema": rows.schema.simpleString(),
        "stream": asdict(stream),
        "statements": dict(statements),
    }
    return _run(
        rows,
        statement_set,
        StreamJob(rows.sparkSession, output, "run_statements", pace, **settings),
        end_of_input,
    )


def run_sql_on_table(
    spark: SparkSession,
    source: str,
    output: str,
    name: str,
    order: str,
    statements: Mapping[str, str],
    time: str | None = None,
    delay_s: float = 1,
    schema: str | None = None,
    end_of_input: bool = False,
    pace: Pace = Pace(),
    lag: int | None = None,
) -> Outputs:
    """Run named statements on a stream of Parquet files with any ``schema``, exposed to SQL as ``name``.

    ``order`` is a column of unique integers that defines arrival order, and ``time`` is the optional event-time
    column. Filters, tumbling windows, window frames and grouped statements can be mixed; see ``run_statements``.

    If ``lag`` is set, ``order`` values may be out of order across files by up to that amount. Rows that
    exceed the lag are written to ``overdue`` as ``(position, file_name, row)``.
    """
    if lag is not None and OVERDUE_TABLE in map(str.lower, statements):
        raise ValueError(f"the job has an output of its own called {OVERDUE_TABLE}")
    rows = stream_parquet(spark, source, schema, pace.files_per_batch)
    statement_set = StatementSet(
        rows, NamedStream(name, order, time, delay_s), statements
    )
    settings = {
        "source": source,
        "stream": asdict(statement_set.stream),
        "statements": dict(statements),
    }
    if lag is None:
        return _run(
            rows,
            statement_set,
            StreamJob(spark, output, "run_sql_on_table", pace, **settings),
            end_of_input,
        )
    buffer = ReorderBuffer("position", lag)
    job = StreamJob(spark, output, "run_sql_on_table", pace, lag=lag, **settings)
    return _run_with_reorder_buffer(rows, statement_set, buffer, job, end_of_input)


def run_sql_on_lines(
    spark: SparkSession,
    source: str,
    output: str,
    statements: Mapping[str, str],
    delay_s: int = 1,
    lag: int | None = None,
    end_of_input: bool = False,
    input_format: str = "text",
    strict: bool = False,
    pace: Pace = Pace(),
) -> Outputs:
    """Run named statements in one pass over raw sensor lines, exposing readings with a valid time as ``readings``.

    Invalid lines are written to ``rejected``, or fail the job in ``strict`` mode. If ``lag`` is set, line ids may
    be out of order across files by up to that amount, and readings that exceed the lag are written to ``overdue``.
    """
    if conflicts := {REJECTED_TABLE, OVERDUE_TABLE} & set(map(str.lower, statements)):
        raise ValueError(f"the job has outputs of its own called {sorted(conflicts)}")
    empty_df = with_event_time(
        spark.createDataFrame([], f"line_id BIGINT, {READING_SCHEMA.toDDL()}")
    )
    statement_set = StatementSet(
        empty_df, _make_readings_stream("line_id", delay_s), statements
    )
    settings = {
        "source": source,
        "statements": dict(statements),
        "delay_s": delay_s,
        "lag": lag,
    }
    job = StreamJob(spark, output, "run_sql_on_lines", pace, **settings)

    def process_batch(
        batch: MicroBatch, readings: DataFrame, count: int | None
    ) -> None:
        statement_set.deliver(batch, readings)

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
        statement_set.close,
    )
    return {name: job.table(name).read() for name in statements}


def _run_single_statement(
    spark: SparkSession,
    source: str,
    output: str,
    kind: Kind,
    statement: str,
    delay_s: int,
    end_of_input: bool,
    pace: Pace,
) -> DataFrame | None:
    """Validate that a statement is of the given kind, then run it on typed readings."""
    table = {Kind.GROUPS: "changes", Kind.WINDOWS: "windows", Kind.FRAMES: "rows"}[kind]
    empty_df = _with_event_time(spark.createDataFrame([], READINGS_SCHEMA))
    statement_set = StatementSet(
        empty_df, _make_readings_stream("seq", delay_s), {table: statement}
    )
    if statement_set.statements[table].kind is not kind:
        raise UnsupportedStatement(f"expected {kind.value}")
    job = StreamJob(
        spark,
        output,
        f"sql_{table}",
        pace,
        source=source,
        statement=statement,
        delay_s=delay_s,
    )
    readings = _with_event_time(
        stream_parquet(spark, source, READINGS_SCHEMA, pace.files_per_batch)
    )
    readings.createOrReplaceTempView(VIEW)
    return _run(
        readings if kind is Kind.GROUPS else filter_timed_readings(readings),
        statement_set,
        job,
        end_of_input,
    )[table]


def track_sql_groups(
    spark: SparkSession, source: str, output: str, statement: str, pace: Pace = Pace()
) -> DataFrame | None:
    """Run a grouped statement and append a per-reading changelog of deletes and inserts to ``changes``.

    Counts, sums, means, variances and standard deviations, with or without DISTINCT, can be combined with
    medians, minima, maxima and similar aggregates (see ``operators.grouped``). All are exact, so the output
    is bit-identical regardless of micro-batch boundaries.
    """
    return _run_single_statement(
        spark, source, output, Kind.GROUPS, statement, 0, False, pace
    )


def run_sql_windows(
    spark: SparkSession,
    source: str,
    output: str,
    statement: str,
    delay_s: int = 1,
    end_of_input: bool = False,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Run a statement that groups by ``window(ts, length)`` and append each window to ``windows`` when it closes.

    The input is limited to readings that have an id and a valid time, and whose window was still open on
    arrival. Any aggregate is supported; the common ones store one state row per group and open window.
    """
    return _run_single_statement(
        spark, source, output, Kind.WINDOWS, statement, delay_s, end_of_input, pace
    )


def run_sql_frames(
    spark: SparkSession,
    source: str,
    output: str,
    statement: str,
    delay_s: int = 1,
    end_of_input: bool = False,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Run a statement with OVER aggregates and append one row per on-time reading to ``rows``.

    Windows are ordered by ``ts``, with ties broken by ``seq``. A frame covers a number of preceding ROWS, a
    preceding time RANGE, or all preceding rows. Late readings and those without an id or a time are excluded.
    """
    return _run_single_statement(
        spark, source, output, Kind.FRAMES, statement, delay_s, end_of_input, pace
    )


def run_batch_over_query(readings: DataFrame, statement: str) -> DataFrame:
    """Run an OVER statement on stored readings, treating none as late. Hot keys are split as in streaming mode."""
    stream = _make_readings_stream("seq", 0)
    rows = _with_event_time(filter_timed_readings(readings))
    rows.createOrReplaceTempView(VIEW)
    query = FramedRows(
        Statement(readings.sparkSession.sql(statement), [VIEW]),
        stream.clocks,
        stream.order,
    )
    return query.of(query.inputs(stream.stamped(rows)), row_count=readings.count())


def run_sql(
    spark: SparkSession, source: str, output: str, statement: str, pace: Pace = Pace()
) -> DataFrame | None:
    """Run any statement that Spark can stream and append a per-batch changelog of its result to ``changes``.

    An append-only result produces only inserts; any other produces deletes and inserts. For a simple
    grouped statement, with or without HAVING, the cost depends only on the groups that a batch updates.
    """
    readings = _with_event_time(
        stream_parquet(spark, source, READINGS_SCHEMA, pace.files_per_batch)
    )
    readings.createOrReplaceTempView(VIEW)
    result = spark.sql(statement)
    if conflicts := {"batch", "step", "is_add"} & set(map(str.lower, result.columns)):
        raise UnsupportedStatement(
            f"the changelog needs the names {sorted(conflicts)} for itself"
        )
    try:
        parsed_statement = Statement(result, [VIEW])
    except UnsupportedStatement:
        parsed_statement = None
    job = StreamJob(spark, output, "run_sql", pace, source=source, statement=statement)
    changelog = job.table("changes")
    if parsed_statement and parsed_statement.kind is Kind.GROUPS:
        write_group_changelog(job, readings, parsed_statement, changelog)
    else:
        write_changelog(job, result, changelog)
    return changelog.read_batches() if changelog.versions() else None
