"""Streaming jobs that use Spark's built-in state store.

Built-in aggregates are partially aggregated on each executor before the shuffle, so hot keys cause no skew.
Evaluating a micro-batch updates that state, so each batch must be evaluated exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.plans.statements import Statement
from rillwork.sinks.tables import KeyedTable, Table
from rillwork.streaming.runner import MicroBatch, StreamJob


def _write_batch(
    batch: MicroBatch, write_fn: Callable[[DataFrame, int], bool], df: DataFrame
) -> None:
    """Write a micro-batch. If an earlier attempt already wrote it, still evaluate it so Spark updates its state."""
    if not write_fn(df, batch.number):
        df.write.format("noop").mode("append").save()


def append_files(
    job: StreamJob, stream: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stateless stream to Parquet files exactly once, and return the output as a DataFrame."""
    path = job.folder.location(name)
    job.start(
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return job.spark.read.schema(stream.schema).parquet(path)


def fan_out(
    job: StreamJob,
    stream: DataFrame,
    transforms: dict[str, Callable[[DataFrame], DataFrame]],
) -> dict[str, DataFrame | None]:
    """Read a stream once and append the output of each row-level transform to its own table."""

    def process_batch(batch: MicroBatch, df: DataFrame) -> None:
        batch.keep(df)
        for name, transform in transforms.items():
            batch.append(job.table(name), transform(df))

    job.run(stream, process_batch)
    return {name: job.table(name).read() for name in transforms}


def upsert_updated_groups(
    job: StreamJob, aggregated_df: DataFrame, target: KeyedTable
) -> None:
    """Upsert the groups updated by each batch into a table keyed by the grouping columns."""
    job.run(
        aggregated_df,
        lambda batch, df: _write_batch(batch, target.upsert, df),
        output_mode="update",
    )


def append_deduplicated(
    job: StreamJob, stream: DataFrame, order: str, target: Table
) -> None:
    """Deduplicate on all columns except ``order`` and append the first occurrence, however late duplicates arrive.

    Uses an aggregation because ``dropDuplicates`` keeps an arbitrary duplicate and shuffles all
    duplicates to one task. A group is new if its minimum ``order`` is above the high-water mark of
    the rows already written. The job fails if a batch has a first occurrence at or below that mark.
    """
    key_cols = [name for name in stream.columns if name != order]
    aggregated_df = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(
            F.min(order).alias(order),
            (F.min_by("_batch_time", order) == F.max("_batch_time")).alias(
                "_just_came"
            ),
        )
    )

    def process_batch(batch: MicroBatch, updated_df: DataFrame) -> None:
        high_water_mark = batch.marks.get("reached")
        batch.measure(batch.keep(updated_df).filter("_just_came"), order)
        new_df = (
            updated_df
            if high_water_mark is None
            else updated_df.filter(F.col(order) > high_water_mark)
        )
        batch.append(target, new_df.select(*stream.columns))

    job.run(aggregated_df, process_batch, output_mode="update")


def _with_change_flag(df: DataFrame, is_add: bool) -> DataFrame:
    return df.select(
        F.lit(2 if is_add else 1).alias("step"), F.lit(is_add).alias("is_add"), "*"
    )


def _diff_as_changelog(old_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
    if old_df is None:
        return _with_change_flag(new_df, True)
    return _with_change_flag(old_df.exceptAll(new_df), False).union(
        _with_change_flag(new_df.exceptAll(old_df), True)
    )


def write_group_changelog(
    job: StreamJob, stream: DataFrame, statement: Statement, target: Table
) -> None:
    """Append the changelog of a GROUP BY statement as ``(step, is_add, columns...)``, deletes first.

    Spark aggregates without HAVING and emits the groups that each batch updated. Only those groups
    are looked up and written. A group that no longer satisfies HAVING is deleted.
    """
    agg_exprs = [call.whole.alias(name) for name, call in statement.calls.items()]
    state = job.keyed_state("groups", statement.keys)

    def process_batch(batch: MicroBatch, updated_df: DataFrame) -> None:
        batch.keep(updated_df).count()
        previous_state_df = batch.look_up(state, updated_df)
        previous_result_df = (
            None if previous_state_df is None else statement.result(previous_state_df)
        )
        batch.append(
            target, _diff_as_changelog(previous_result_df, statement.result(updated_df))
        )
        batch.upsert(state, updated_df)

    grouped = statement.inputs(stream).groupBy(*statement.keys)
    job.run(
        grouped.agg(F.count("*").alias("_members"), *agg_exprs),
        process_batch,
        output_mode="update",
    )


def write_changelog(job: StreamJob, result_df: DataFrame, target: Table) -> None:
    """Append the changelog of any streaming query as ``(step, is_add, columns...)``, deletes first.

    A query that supports append mode produces only inserts. Any other runs in complete mode and is
    diffed against its previous result after each batch, which suits small results such as a top ten.
    """

    def process_complete_batch(batch: MicroBatch, df: DataFrame) -> None:
        state = job.state("result")
        _write_batch(batch, state.replace, df)
        batch.append(target, _diff_as_changelog(batch.stored(state), state.read()))

    try:
        job.run(
            result_df,
            lambda batch, df: _write_batch(
                batch, target.append, _with_change_flag(df, True)
            ),
        )
    except AnalysisException as exc:
        if not (exc.getCondition() or "").startswith("STREAMING_OUTPUT_MODE"):
            raise
        job.run(result_df, process_complete_batch, output_mode="complete")
