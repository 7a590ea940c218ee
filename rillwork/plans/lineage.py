"""Materialize and cache DataFrames for reuse, in ways that tolerate executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rillwork.session import new_scratch_path


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, truncating their lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def in_background(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> Iterator[Future[DataFrame]]:
    """Run ``compute`` in a background thread, so its Spark jobs run concurrently with the ``with`` block's."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(compute))
