"""A job that runs SQL INSERT INTO and INSERT OVERWRITE statements against a named table."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rillwork.plans.inserts import Insert
from rillwork.plans.statements import UnsupportedStatement
from rillwork.sinks.folders import Folder
from rillwork.sinks.named import NamedCsvTable
from rillwork.sources.tables import READINGS_SCHEMA, read_parquet, stream_parquet
from rillwork.streaming.runner import MicroBatch, Pace, StreamJob

STREAM_VIEW = "readings"
STORED_VIEW = "stored_readings"

_RUN_METADATA_FILE = "_run.json"


def _validate_insert(
    spark: SparkSession, table: NamedCsvTable, statement: str
) -> Insert:
    insert = Insert.parse(spark, statement)
    if insert.table.lower() != table.name.lower():
        raise UnsupportedStatement(
            f"{insert.table} is not the declared table {table.name}"
        )
    if insert.overwrites and insert.rows.isStreaming:
        raise UnsupportedStatement(
            "a stream can insert into a table, but not replace its content"
        )
    return insert._replace(rows=table.fitted(insert.in_order_of(table.schema.names)))


def _insert_stream(
    job: StreamJob, stream_df: DataFrame, table: NamedCsvTable, load_id: str
) -> None:
    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        # A replayed batch isn't rewritten, but it must still be evaluated so that any query state advances.
        if not table.insert(batch_df, "append", f"{load_id}-{batch.number}"):
            batch_df.write.format("noop").mode("append").save()

    job.run(stream_df, process_batch)


def run_inserts(
    spark: SparkSession,
    source: str,
    output: str,
    table: str,
    schema: str,
    statements: Sequence[str],
    location: str | None = None,
    append: bool = False,
    pace: Pace = Pace(),
    after_each: Callable[[int], None] | None = None,
) -> DataFrame:
    """Declare a headerless CSV ``table``, run INSERT INTO and INSERT OVERWRITE ``statements`` on it, and read it back.

    Statements run sequentially. They can query the streaming view ``readings``, its batch equivalent
    ``stored_readings``, the target table, and any other table or view in the session. All are validated
    against ``schema`` before the first one runs. ``after_each`` is called with each completed statement's number.

    The table is stored at ``location``, which defaults to ``table`` under the output directory. If it is not
    empty, a new run must set ``append`` or start with an overwrite. Rerunning the job resumes it: streaming
    statements process newly arrived data, and completed batch statements are skipped.
    """
    output_dir = Folder(spark, output)
    target = NamedCsvTable(
        spark, table, location or output_dir.location("table"), schema
    )
    stream_parquet(
        spark, source, READINGS_SCHEMA, pace.files_per_batch
    ).createOrReplaceTempView(STREAM_VIEW)
    read_parquet(spark, source, READINGS_SCHEMA).createOrReplaceTempView(STORED_VIEW)
    inserts = [_validate_insert(spark, target, statement) for statement in statements]
    if pace.interval and any(insert.rows.isStreaming for insert in inserts[:-1]):
        raise UnsupportedStatement(
            "a stream that keeps running has to be the last statement"
        )
    allow_existing_rows = (
        append
        or output_dir.has(_RUN_METADATA_FILE)
        or all(insert.overwrites for insert in inserts[:1])
    )
    if not allow_existing_rows and not target.read().isEmpty():
        raise FileExistsError(f"{table} already holds rows")
    output_dir.publish_json(_RUN_METADATA_FILE, {"id": uuid.uuid4().hex})

    for statement_number, statement in enumerate(statements, start=1):
        settings = {"source": source, "location": location, "statement": statement}
        job = StreamJob(
            spark,
            output_dir.location(f"statement-{statement_number}"),
            "run_inserts",
            pace,
            **settings,
        )
        insert, load_id = (
            _validate_insert(spark, target, statement),
            f"{output_dir.read_json(_RUN_METADATA_FILE)['id']}-{statement_number}",
        )
        if insert.rows.isStreaming:
            _insert_stream(job, insert.rows, target, load_id)
        else:
            target.insert(
                insert.rows, "replace" if insert.overwrites else "append", load_id
            )
        if after_each:
            after_each(statement_number)
    return target.read()
