"""One-dimensional k-means with a cost within a few percent of the optimum.

Spark aggregates the values into bins. In one dimension, the optimal clustering of the bins can be found
exactly by dynamic programming. Bins are then split until the within-bin variance is negligible, so the
guarantee holds for any distribution, and there is no random initialization to cause a poor local optimum.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted
from rillwork.plans.search import array_sql, look_up

_NEW_BINS_PER_PASS = 1024
_MAX_SPLITS_PER_PASS = 64

# If the within-bin sum of squares is at most this fraction of the cost, the result is within 7% of the optimum.
_WITHIN_BIN_COST_RATIO = 1e-3
_NEGLIGIBLE_COST = 1e-4

# How far a value may lie on the wrong side of the midpoint between two centroids.
_BOUNDARY_TOLERANCE = 1e-3


class _Bins(NamedTuple):
    size: np.ndarray
    mean: np.ndarray
    hidden: np.ndarray
    low: np.ndarray
    high: np.ndarray


def cluster_values(df: DataFrame, value: str, k: int) -> DataFrame:
    """Add ``cluster``, numbered from 1 by ascending ``centre``, to rows with a finite value.

    Produces ``k`` clusters, or one per distinct value if there are fewer. ``df`` is scanned several
    times, so it should be materialized.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    lower_bounds, centroids = _fit_clusters(df, value, k)
    clustered_df = _assign_bins(df, value, lower_bounds, "cluster")
    return clustered_df.withColumn(
        "centre", F.expr(f"get({array_sql(centroids, 'double')}, cluster - 1)")
    )


def _assign_bins(df: DataFrame, value: str, edges: list[float], name: str) -> DataFrame:
    return look_up(df, name, [quoted(value)], [(edge,) for edge in edges], "double")


def _fit_clusters(df: DataFrame, value: str, k: int) -> tuple[list[float], list[float]]:
    """Return the minimum value and the centroid of each cluster."""
    edges: list[float] = []
    while True:
        agg_exprs = [
            F.count("*"),
            F.avg(value),
            F.var_pop(value) * F.count("*"),
            F.min(value),
            F.max(value),
        ]
        bin_stats = sorted(
            _assign_bins(df, value, edges, "_bin")
            .groupBy("_bin")
            .agg(*agg_exprs)
            .collect()
        )
        if not bin_stats:
            return [], []
        bins = _Bins(*np.array(bin_stats, dtype=float).T[1:])
        cluster_starts, cost = _find_optimal_split(bins, min(k, len(bins.size)))
        centroids = np.add.reduceat(
            bins.size * bins.mean, cluster_starts
        ) / np.add.reduceat(bins.size, cluster_starts)
        bins_to_split = _find_bins_to_split(bins, cluster_starts, centroids, cost, k)
        if not len(bins_to_split):
            return bins.low[cluster_starts].tolist(), centroids.tolist()
        fractions = np.linspace(0, 1, _NEW_BINS_PER_PASS // len(bins_to_split) + 2)[
            1:, None
        ]
        edges = np.union1d(
            edges,
            bins.low[bins_to_split] * (1 - fractions)
            + bins.high[bins_to_split] * fractions,
        ).tolist()


def _find_optimal_split(bins: _Bins, k: int) -> tuple[np.ndarray, float]:
    """Return the first bin index of each of the ``k`` clusters that minimize squared error, and that cost."""
    num_bins = len(bins.size)
    cost = np.full((k + 1, num_bins + 1), np.inf)
    cost[0, 0] = 0.0
    backpointers = np.zeros((k + 1, num_bins + 1), dtype=int)
    for end in range(1, num_bins + 1):
        # Accumulate offsets backwards from the last bin so that an outlier can't degrade the other sums' precision.
        sizes = bins.size[:end][::-1]
        offsets = bins.mean[:end][::-1] - bins.mean[end - 1]
        squared_error = np.cumsum(sizes * offsets**2) - np.cumsum(
            sizes * offsets
        ) ** 2 / np.cumsum(sizes)
        candidate_costs = cost[:-1, :end] + squared_error[::-1]
        backpointers[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)
    cluster_starts = [num_bins]
    for num_clusters in range(k, 0, -1):
        cluster_starts.insert(0, backpointers[num_clusters, cluster_starts[0]])
    return np.array(cluster_starts[:-1]), cost[k, num_bins]


def _find_bins_to_split(
    bins: _Bins, cluster_starts: np.ndarray, centroids: np.ndarray, cost: float, k: int
) -> np.ndarray:
    """Return the bins with the largest within-bin sum of squares, or else those that straddle a cluster boundary."""
    is_splittable = bins.low < bins.high
    if len(bins.size) < k or bins.hidden.sum() > max(
        _WITHIN_BIN_COST_RATIO * cost, _NEGLIGIBLE_COST
    ):
        candidates = np.flatnonzero(is_splittable)
        return candidates[
            np.argsort(-bins.hidden[candidates], kind="stable")[:_MAX_SPLITS_PER_PASS]
        ]
    midpoints = (centroids[:-1] + centroids[1:]) / 2
    upper_bins = cluster_starts[1:]
    straddling = np.union1d(
        (upper_bins - 1)[bins.high[upper_bins - 1] > midpoints + _BOUNDARY_TOLERANCE],
        upper_bins[bins.low[upper_bins] < midpoints - _BOUNDARY_TOLERANCE],
    )
    return straddling[is_splittable[straddling]]
