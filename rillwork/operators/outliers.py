"""Per-key outlier detection and removal. All functions expect finite values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillwork.operators.frames import add_context_rows, drop_context_rows
from rillwork.plans.joins import join_on, union_by_name
from rillwork.plans.lineage import materialize
from rillwork.plans.slices import SlicePlan, get_min_slice_rows

# Prevents rounding error from deciding whether a value exactly on a threshold is an outlier.
_TOLERANCE = 1e-6

_CLIP_RESULT_SCHEMA = (
    StructType()
    .add("kept", "long")
    .add("removed", "long")
    .add("mean", "double")
    .add("rounds", "integer")
)


def detect_spikes(
    df: DataFrame, slice_plan: SlicePlan, value: str, preceding: int, distance: float
) -> DataFrame:
    """Return rows that differ by more than ``distance`` from their ``baseline``, the mean of the ``preceding`` rows.

    A row with fewer than ``preceding`` rows before it has no baseline and is never returned.
    """
    frame = slice_plan.window.rowsBetween(-preceding, -1)
    baseline = F.when(F.count("*").over(frame) == preceding, F.avg(value).over(frame))
    with_baseline = drop_context_rows(
        add_context_rows(df, slice_plan, preceding).withColumn("baseline", baseline)
    )
    return with_baseline.filter(
        F.abs(F.col(value) - F.col("baseline")) > distance + _TOLERANCE
    )


def compute_clipped_mean(
    df: DataFrame, keys: Sequence[str], value: str, sigmas: float = 3.0
) -> DataFrame:
    """Return each key's sigma-clipped ``mean``, with the ``kept`` and ``removed`` row counts and the number of ``rounds``.

    Each round removes all values more than ``sigmas`` population standard deviations from the mean.
    Rounds repeat until one removes nothing.

    Rows are first aggregated into distinct values with weights. Low-cardinality keys are then clipped
    within a single task. High-cardinality keys stay distributed, which costs two passes per round.
    """
    if sigmas < 1:
        raise ValueError(
            "less than one standard deviation could remove all of a key's values"
        )
    weighted = materialize(
        df.groupBy(*keys, F.col(value).alias("value")).agg(
            F.count("*").alias("weight")
        ),
        "values",
    )
    key_counts = weighted.groupBy(*keys).agg(
        F.count("*").alias("_values"), F.sum("weight").alias("total")
    )
    large_keys = key_counts.filter(
        F.col("_values") > 4 * get_min_slice_rows(df.sparkSession)
    ).drop("_values")
    if large_keys.isEmpty():
        return _clip_in_tasks(weighted, keys, sigmas)

    large_keys = materialize(large_keys, "wide-keys")
    salted = weighted.withColumn("_salt", F.xxhash64("value"))
    slice_plan = SlicePlan.plan(salted, keys, ["_salt"])
    sliced = slice_plan.assign(salted)
    small_df = join_on(sliced, slice_plan.spread(large_keys), slice_plan.groups, "anti")
    large_df = materialize(
        join_on(sliced, slice_plan.spread(large_keys), slice_plan.groups, "semi"),
        "wide-values",
    )
    return union_by_name(
        _clip_in_tasks(small_df, keys, sigmas),
        _clip_by_joins(large_df, large_keys, slice_plan, sigmas),
    )


def _clip_in_tasks(
    weighted: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    collected = weighted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("value", "weight"))).alias("_values")
    )
    schema = StructType([*collected.select(*keys).schema, *_CLIP_RESULT_SCHEMA])
    return collected.mapInArrow(partial(_clip_batches, list(keys), sigmas), schema)


def _clip_batches(keys: list[str], sigmas: float, batches) -> Iterator[pa.RecordBatch]:
    """Run vectorized sigma clipping over all keys in each batch, dropping a key's values once it converges."""
    for batch in batches:
        value_lists, num_keys = batch.column("_values"), batch.num_rows
        key_idx = np.repeat(np.arange(num_keys), value_lists.value_lengths().to_numpy())
        values, weights = (
            field.to_numpy() for field in value_lists.flatten().flatten()
        )
        total = np.bincount(key_idx, weights, num_keys)
        kept = total.copy()
        mean = np.zeros(num_keys)
        rounds = np.zeros(num_keys, dtype=np.int32)
        while len(values):
            active = np.unique(key_idx)
            kept[active] = np.bincount(key_idx, weights, num_keys)[active]
            mean[active] = (np.bincount(key_idx, weights * values, num_keys) / kept)[
                active
            ]
            distance = np.abs(values - mean[key_idx])
            threshold = (
                sigmas
                * np.sqrt(np.bincount(key_idx, weights * distance**2, num_keys) / kept)
                + _TOLERANCE
            )
            is_outlier = distance > threshold[key_idx]
            has_outliers = np.bincount(key_idx, is_outlier, num_keys) > 0
            rounds += has_outliers
            remaining = has_outliers[key_idx] & ~is_outlier
            key_idx = key_idx[remaining]
            values = values[remaining]
            weights = weights[remaining]
        results = [kept.astype(np.int64), (total - kept).astype(np.int64), mean, rounds]
        yield pa.record_batch(
            [*batch.select(keys).columns, *results], [*keys, *_CLIP_RESULT_SCHEMA.names]
        )


def _clip_by_joins(
    weighted: DataFrame, totals: DataFrame, slice_plan: SlicePlan, sigmas: float
) -> DataFrame:
    """Run distributed sigma clipping using joins.

    A key's retained values always form a single interval, so only its bounds are carried between rounds.
    """
    keys = slice_plan.keys
    value = F.col("value")
    weight = F.col("weight")

    def filter_within_bounds(key_bounds: DataFrame) -> DataFrame:
        return join_on(
            weighted, slice_plan.spread(key_bounds), slice_plan.groups
        ).filter("value BETWEEN low AND high")

    active = totals.withColumns({"low": F.lit(-np.inf), "high": F.lit(np.inf)})
    results = []
    while not active.isEmpty():
        means = (
            filter_within_bounds(active)
            .groupBy(*keys, "total")
            .agg(
                F.sum(weight).alias("kept"),
                (F.sum(weight * value) / F.sum(weight)).alias("mean"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
        )
        threshold = (
            sigmas
            * F.sqrt(F.sum(weight * (value - F.col("mean")) ** 2) / F.sum(weight))
            + _TOLERANCE
        )
        stats = materialize(
            filter_within_bounds(means)
            .groupBy(*means.columns)
            .agg(threshold.alias("reach")),
            "clipping",
        )
        has_outliers = F.greatest(
            F.col("mean") - F.col("low"), F.col("high") - F.col("mean")
        ) > F.col("reach")
        converged = stats.filter(~has_outliers).withColumns(
            {"removed": F.expr("total - kept"), "rounds": F.lit(len(results))}
        )
        results.append(converged.select(*keys, *_CLIP_RESULT_SCHEMA.names))
        low = F.greatest("low", F.col("mean") - F.col("reach"))
        high = F.least("high", F.col("mean") + F.col("reach"))
        active = stats.filter(has_outliers).select(
            *keys, "total", low.alias("low"), high.alias("high")
        )
    return union_by_name(*results)
