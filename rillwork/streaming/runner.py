"""Run streaming jobs in micro-batches with exactly-once semantics.

Structured Streaming determines the contents of each micro-batch and replays it after a failure. The
job's batch handler computes the next version of each table from the batch and the previous table
versions. Writes are idempotent: versions already committed by a failed attempt are skipped.
"""

from __future__ import annotations

import json
import logging
import math
import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rillwork.sinks.folders import Folder
from rillwork.sinks.tables import KeyedTable, Table

_log = logging.getLogger(__name__)

_CHECKPOINT_DIR = "_checkpoint"
_JOB_METADATA_FILE = "job.json"
_CLOSED_MARKER_FILE = "closed.json"

# Default to the RocksDB state store because state may outgrow the heap. Session settings take precedence.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# The JVM won't JIT-compile larger methods. With this limit, Spark generates several small ones for wide-row stages.
_CODEGEN_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

ROWS_PER_TASK_CONFIG_KEY = "spark.rillwork.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000
_MAX_TASKS = 65_536
# Approximate size of one row in compressed shuffle data.
_SHUFFLED_ROW_BYTES = 16

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Overrides spark.sql.shuffle.partitions when set.
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_FILE_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


class OutOfOrderInput(ValueError):
    """Raised when a micro-batch contains rows that precede rows already processed."""


class StreamClosed(ValueError):
    """Raised when rows arrive after the input was marked complete."""


@dataclass(frozen=True)
class Pace:
    """Controls how a stream is split into micro-batches and when the job stops.

    By default, a job processes all available input as one batch and returns; rerunning it resumes
    from the checkpoint. ``files_per_batch`` limits the batch size for file sources, and
    ``messages_per_batch`` for message brokers. With an ``interval`` such as ``"10 seconds"``, the job
    keeps running and polls for input at that interval.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    messages_per_batch: int | None = None


class MicroBatch:
    """Context passed to a batch handler. Writes are queued and run concurrently after the handler returns.

    ``marks`` holds small progress values, such as the watermark, that carry over to the next batch.
    """

    def __init__(self, job: StreamJob, spark: SparkSession, batch_id: int, marks: dict):
        self.job = job
        self.spark = spark
        self.number = batch_id
        self.marks = marks
        self._writes: list[Callable[[], object]] = []
        self._cached: list[DataFrame] = []
        self._settled: list[str] = []
        self._replaced: dict[str, str | None] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Cache a DataFrame that the handler reuses, until the batch completes."""
        self._cached.append(rows.persist())
        return rows

    def settle(self, rows: DataFrame) -> DataFrame:
        """Eagerly materialize a DataFrame to temporary files that are deleted when the batch completes.

        Unlike caching, this truncates the lineage, so the query plan doesn't blow up across chained stages.
        """
        self._settled.append(name := uuid.uuid4().hex)
        self.job.scratch.publish(name, rows.write.parquet)
        return self.spark.read.schema(rows.schema).parquet(
            self.job.scratch.location(name)
        )

    def stored(self, table: Table | KeyedTable) -> DataFrame | None:
        """Return the table's snapshot from before this batch, or None if it didn't exist."""
        return table.read(before=self.number)

    def look_up(self, table: KeyedTable, keys_df: DataFrame) -> DataFrame | None:
        return table.look_up(keys_df, before=self.number)

    def append(self, table: Table, rows: DataFrame) -> None:
        self.later(lambda: table.append(rows, self.number))

    def replace(self, table: Table, rows: DataFrame) -> None:
        self.later(lambda: table.replace(rows, self.number))

    def upsert(
        self, table: KeyedTable, rows: DataFrame, removed: str | None = None
    ) -> None:
        self.later(lambda: table.upsert(rows, self.number, removed))

    def later(self, write_fn: Callable[[], object]) -> None:
        self._writes.append(write_fn)

    def measure(
        self, rows: DataFrame, order: str | None = None, **extra_aggs: Column
    ) -> dict:
        """Count ``rows`` and evaluate ``extra_aggs`` in a single pass.

        If ``order`` is given, also validate that the batch follows all earlier batches in that column.
        Rows may be unordered within a batch, but results that were already emitted can't be revised
        to include an earlier row.
        """
        bounds = {"first": F.min(order), "last": F.max(order)} if order else {}
        agg_exprs = {"rows": F.count("*"), **bounds, **extra_aggs}
        metrics = (
            rows.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
            .collect()[0]
            .asDict()
        )
        if order:
            self.follow(order, metrics["first"], metrics["last"])
        self._size_tasks(metrics["rows"])
        return metrics

    def resize_tasks(self, row_count: int) -> None:
        """Retune the partition settings for a larger row count than was measured."""
        original_conf, self._replaced = self._replaced, {}
        self._size_tasks(row_count)
        self._replaced |= original_conf

    def _size_tasks(self, row_count: int) -> None:
        """Increase parallelism for the duration of a large batch to limit the rows per task.

        Spark uses a fixed partition count and coalesces partitions by compressed size. Readings
        compress so well that one task would sort millions of rows, at twenty times that size.
        Session settings can make tasks smaller than the limit, but not larger.
        """
        conf = self.spark.conf
        rows_per_task = int(
            conf.get(ROWS_PER_TASK_CONFIG_KEY, str(_DEFAULT_ROWS_PER_TASK))
        )
        num_tasks = min(math.ceil(row_count / rows_per_task), _MAX_TASKS)
        if num_tasks <= 1 or self._replaced:
            return
        task_bytes = rows_per_task * _SHUFFLED_ROW_BYTES
        overrides = {
            _SHUFFLE_PARTITIONS_KEY: max(
                num_tasks, int(conf.get(_SHUFFLE_PARTITIONS_KEY))
            ),
            _ADVISORY_PARTITION_SIZE_KEY: min(
                task_bytes,
                _parse_byte_size(
                    conf.get(_ADVISORY_PARTITION_SIZE_KEY, str(task_bytes))
                ),
            ),
        }
        if initial_partitions := conf.get(_INITIAL_PARTITIONS_KEY, None):
            overrides[_INITIAL_PARTITIONS_KEY] = max(num_tasks, int(initial_partitions))
        if conf.get(_MIN_FILE_PARTITIONS_KEY, None) is None:
            overrides[_MIN_FILE_PARTITIONS_KEY] = max(
                num_tasks, self.spark.sparkContext.defaultParallelism
            )
        for name, value in overrides.items():
            self._replaced[name] = conf.get(name, None)
            conf.set(name, str(value))

    def follow(
        self, order: str, first: int | None, last: int | None, mark: str = "reached"
    ) -> None:
        """Check that the ``first`` value of ``order``, if any, exceeds the high-water mark, then advance the mark."""
        if first is None:
            return
        high_water_mark = self.marks.get(mark)
        if high_water_mark is not None and first <= high_water_mark:
            raise OutOfOrderInput(
                f"{order} {first} arrived after {order} {high_water_mark} had been processed"
            )
        self.marks[mark] = last

    def _write_all(self) -> None:
        with ThreadPoolExecutor(max(len(self._writes), 1)) as pool:
            for future in [
                pool.submit(inheritable_thread_target(self.spark)(write_fn))
                for write_fn in self._writes
            ]:
                future.result()

    def _release(self) -> None:
        for name, value in self._replaced.items():
            if value is None:
                self.spark.conf.unset(name)
            else:
                self.spark.conf.set(name, value)
        for df in reversed(self._cached):
            df.unpersist()
        for name in self._settled:
            self.job.scratch.discard_own(name)


BatchHandler = Callable[[MicroBatch, DataFrame], None]


class StreamJob:
    """A resumable streaming job that stores its outputs, state and checkpoints under the ``output`` folder.

    The folder is rejected if it contains unrelated data or was initialized by another job, or by the
    same job with different ``settings``, because resuming would mix the results of two runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name: str,
        pace: Pace = Pace(),
        **settings,
    ):
        self.spark = spark
        self.pace = pace
        self.folder = Folder(spark, output)
        self._own = Folder(spark, self.folder.location(_CHECKPOINT_DIR))
        self._marks = Folder(spark, self._own.location("marks"))
        self.scratch = Folder(spark, self._own.location("scratch"))
        self._tables: dict[str, Table | KeyedTable] = {}
        self.checkpoint = self._own.location("stream")

        metadata = json.loads(json.dumps({"job": name, **settings}, default=str))
        existing_metadata = self._own.read_json(_JOB_METADATA_FILE)
        if existing_metadata is None and set(self.folder.names()) - {_CHECKPOINT_DIR}:
            raise FileExistsError(
                f"{output} exists and is not a run that could be resumed"
            )
        if existing_metadata is not None and existing_metadata != metadata:
            raise FileExistsError(
                f"{output} belongs to another run: {existing_metadata}"
            )
        self._own.publish_json(_JOB_METADATA_FILE, metadata)

    def table(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(self.spark, self.folder.location(name))
        return self._tables[name]

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        if name not in self._tables:
            self._tables[name] = KeyedTable(
                self.spark, self.folder.location(name), keys
            )
        return self._tables[name]

    def state(self, name: str) -> Table:
        """Return a state table that is internal to the job."""
        return self.table(f"{_CHECKPOINT_DIR}/state/{name}")

    def keyed_state(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return self.keyed_table(f"{_CHECKPOINT_DIR}/state/{name}", keys)

    @property
    def marks(self) -> dict:
        """The progress values saved by the last completed batch."""
        return self._marks_before(self._next_number())

    def run(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        closing: Callable[[MicroBatch], None] | None = None,
    ) -> None:
        """Call ``handler`` for every micro-batch.

        Passing ``closing`` marks the input as complete once the available data is processed. It runs
        as a final batch to flush pending state, and later input is rejected. A job with a trigger
        interval has no end of input, so stopping it flushes nothing.
        """
        errors: list[Exception] = []

        def on_batch(rows: DataFrame, batch_id: int) -> None:
            try:
                if self._own.has(_CLOSED_MARKER_FILE):
                    raise StreamClosed(
                        f"the input of {self.folder.path} was declared complete; start a new run"
                    )
                with self._batch(rows.sparkSession, batch_id) as batch:
                    handler(batch, rows)
            except Exception as exc:
                errors.append(exc)
                raise

        if closing and self._own.has(_CLOSED_MARKER_FILE):
            self._close(closing)
        try:
            self.start(
                stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
            )
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise
        if closing and not self.pace.interval and self._next_number() > 0:
            self._close(closing)

    def start(self, writer: DataStreamWriter) -> None:
        """Start a writer that already has a sink, using the job's trigger, and block until the query terminates."""
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        with _temporary_conf_defaults(
            self.spark, _STATE_STORE_DEFAULTS | _CODEGEN_DEFAULTS
        ):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _close(self, closing: Callable[[MicroBatch], None]) -> None:
        self._own.publish_json(_CLOSED_MARKER_FILE, {"batch": self._next_number()})
        batch_id = self._own.read_json(_CLOSED_MARKER_FILE)["batch"]
        if not self._marks.has(str(batch_id)):
            with self._batch(self.spark, batch_id) as batch:
                closing(batch)

    @contextmanager
    def _batch(self, spark: SparkSession, batch_id: int) -> Iterator[MicroBatch]:
        batch = MicroBatch(self, spark, batch_id, self._marks_before(batch_id))
        start_time = time.monotonic()
        try:
            yield batch
            batch._write_all()
            self._marks.publish_json(str(batch_id), batch.marks)
            self._marks.discard_own(str(batch_id - 2))
            _log.info(
                "%s: batch %d took %.1f s %s",
                self.folder.path,
                batch_id,
                time.monotonic() - start_time,
                batch.marks,
            )
        finally:
            batch._release()

    def _marks_before(self, batch_id: int) -> dict:
        return self._marks.read_json(str(batch_id - 1)) or {}

    def _next_number(self) -> int:
        return (
            max(
                (int(name) for name in self._marks.names() if name.isdigit()),
                default=-1,
            )
            + 1
        )


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``64m`` or ``64MB``, into bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are unset in the session, for use while a query starts."""
    missing = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)
