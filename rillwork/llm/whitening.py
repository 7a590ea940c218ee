"""Embedding whitening via Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006).

The covariance matrix is never materialized. Each pass over the vectors multiplies it by a tall-skinny
block Q by summing X^T(XQ) across tasks, where X is a task's centred rows. A Chebyshev recurrence of
these passes damps the unwanted part of the spectrum, QR re-orthonormalizes the block, and a Rayleigh-Ritz
step extracts eigenpairs. This repeats until the residuals are within tolerance. Only tall-skinny blocks
are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted
from rillwork.llm.arrays import list_array
from rillwork.llm.layout import stored

MatrixProduct = Callable[[np.ndarray], np.ndarray]

_VALUES_PER_TILE = 1 << 15
_OVERSAMPLING_COLUMNS = 24
_MAX_DEGREE = 10
_FILTERS_PER_WIDTH = 12
# If a filter amplified the top eigenvector by more than this, the others would be lost to rounding error.
_MAX_GROWTH = 1e9
_EPSILON = float(np.finfo(float).eps)


class _MinEigenvalueEstimator:
    """Estimates the smallest eigenvalue with Lanczos steps, piggybacked on each pass as one extra column."""

    def __init__(self, matmul: MatrixProduct, start: np.ndarray):
        self._product = matmul
        self._probe = start / np.linalg.norm(start)
        self._basis = self._images = np.empty((len(start), 0))

    def times(self, block: np.ndarray) -> np.ndarray:
        if self._basis.shape[1] == len(block):
            return self._product(block)
        images = self._product(np.column_stack([block, self._probe]))
        self._basis = np.column_stack([self._basis, self._probe])
        self._images = np.column_stack([self._images, images[:, -1]])
        self._probe = np.linalg.qr(np.column_stack([self._basis, images[:, -1]]))[0][
            :, -1
        ]
        return images[:, :-1]

    def estimate(self) -> float:
        values, _, _, residuals = _ritz_pairs(self._basis, self._images)
        return max(values[-1] - 2 * residuals[-1], 0.0) if len(values) > 2 else 0.0


def _ritz_pairs(basis: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return an orthonormal basis's Ritz values (descending), Ritz vectors, their images and residual norms."""
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    values = values[::-1]
    vectors = basis @ rotation[:, ::-1]
    images = images @ rotation[:, ::-1]
    return values, vectors, images, np.linalg.norm(images - vectors * values, axis=0)


def _apply_chebyshev_filter(
    matmul: MatrixProduct,
    block: np.ndarray,
    images: np.ndarray,
    centre: float,
    radius: float,
    degree: int,
):
    """Multiply ``block`` by the Chebyshev matrix polynomial that is bounded by 1 within ``radius`` of ``centre``."""
    previous = block
    current = (images - centre * block) / radius
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * (matmul(current) - centre * current) / radius - previous,
        )
    return current


def leading_eigenpairs(
    matmul: MatrixProduct, dimension: int, count: int, tolerance: float
) -> tuple[np.ndarray, ...]:
    """Return the largest eigenvalues, their eigenvectors and residuals for a positive semi-definite matrix.

    The matrix is accessed only through ``matmul``. No residual exceeds ``tolerance`` times the largest
    eigenvalue. If clustered eigenvalues stall convergence, the block is widened; at full dimension
    the result is exact.
    """
    rng = np.random.default_rng(0)
    estimator = _MinEigenvalueEstimator(matmul, rng.standard_normal(dimension))
    block = rng.standard_normal(
        (dimension, min(count + max(count, _OVERSAMPLING_COLUMNS), dimension))
    )
    while True:
        for _ in range(_FILTERS_PER_WIDTH):
            basis = np.linalg.qr(block)[0]
            values, vectors, images, residuals = _ritz_pairs(
                basis, estimator.times(basis)
            )
            threshold = tolerance * values[0]
            max_residual = residuals[:count].max()
            if max_residual <= threshold or len(values) == dimension:
                return values[:count], vectors[:, :count], residuals[:count]
            lower_bound = (
                estimator.estimate() if estimator.estimate() < values[-1] else 0.0
            )
            centre, radius = (values[-1] + lower_bound) / 2, max(
                (values[-1] - lower_bound) / 2, _EPSILON * values[0]
            )
            max_rate, min_rate = (
                math.acosh(max((values[n] - centre) / radius, 1 + 1e-9))
                for n in (0, count - 1)
            )
            required_degree = math.log(20 * max_residual / threshold) / min_rate
            max_stable_degree = math.log(_MAX_GROWTH) / max_rate
            degree = max(
                1, min(math.ceil(required_degree), int(max_stable_degree), _MAX_DEGREE)
            )
            block = _apply_chebyshev_filter(
                estimator.times, vectors, images, centre, radius, degree
            )
        block = np.column_stack([block, rng.standard_normal(block.shape)])[
            :, :dimension
        ]


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers."""
    has_non_finite = F.exists(
        vector, lambda x: ~F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )
    return F.coalesce((F.size(vector) > 0) & ~has_non_finite, F.lit(False))


def _pack_tiles(
    dimension: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack multiple vectors per row as raw doubles, so later passes can read them without conversion."""
    for batch in filter(len, batches):
        rows = batch["vector"].flatten().to_numpy().reshape(-1, dimension)
        tiles = np.array_split(rows, min(len(rows), -(-rows.size // _VALUES_PER_TILE)))
        yield pa.record_batch({"tile": [tile.tobytes() for tile in tiles]})


def _sum_partition(
    term: MatrixProduct, dimension: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = (
        np.frombuffer(tile.as_py()).reshape(-1, dimension)
        for batch in batches
        for tile in batch["tile"]
    )
    total = np.ravel(sum(map(term, tiles), 0.0))
    yield pa.record_batch({"cell": np.arange(len(total)), "part": total})


def _total(tiles: DataFrame, dimension: int, term: MatrixProduct) -> np.ndarray:
    """Return the flattened sum of ``term`` over all tiles. Partial sums are aggregated by cell on the executors."""
    partial_sums_df = tiles.mapInArrow(
        partial(_sum_partition, term, dimension), "cell BIGINT, part DOUBLE"
    )
    return np.array(
        [
            total
            for _, total in sorted(
                partial_sums_df.groupBy("cell").sum("part").collect()
            )
        ]
    )


def _scatter_matmul(
    mean: np.ndarray, block: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    centred = rows - mean
    return centred.T @ (centred @ block)


@dataclass(frozen=True)
class WhiteningModel:
    """The leading principal components of ``n`` vectors, with population variances (divisor ``n``)."""

    n: int
    mean: np.ndarray
    total_variance: float
    variances: np.ndarray
    """The eigenvalues in descending order."""
    components: np.ndarray
    """Unit eigenvectors as columns, each signed so that its largest-magnitude entry is positive."""
    residuals: np.ndarray
    """Error bounds: each variance is within its residual of a true eigenvalue of the covariance matrix."""
    passes: int

    @property
    def explained(self) -> np.ndarray:
        return self.variances / (self.total_variance or 1.0)

    def apply(
        self, rows: DataFrame, column: str = "embedding", name: str = "whitened"
    ) -> DataFrame:
        """Filter to rows with a valid vector of the fitted dimension and add the whitened vector as ``name``."""
        mean = self.mean
        projection = self.components / np.sqrt(self.variances)
        vector = F.col(quoted(column)).cast("array<double>")

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            coordinates = (
                vectors.flatten().to_numpy().reshape(len(vectors), len(mean)) - mean
            ) @ projection
            return list_array(
                coordinates.ravel(), np.arange(len(vectors) + 1) * projection.shape[1]
            )

        return rows.filter(
            is_valid_vector(vector) & (F.size(vector) == len(mean))
        ).withColumn(name, whiten(vector))

    def identity_error(self, rows: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened rows' covariance and the identity matrix.

        On data the model was not fitted on, this measures drift. Returns 0 if there are no rows or components.
        """
        index_pairs = combinations_with_replacement(range(len(self.variances)), 2)
        error_exprs = [
            f"abs(covar_pop(whitened[{i}], whitened[{j}]) - {int(i == j)})"
            for i, j in index_pairs
        ]
        whitened_df = self.apply(rows.select(F.col(quoted(column)).alias("embedding")))
        return (
            (
                whitened_df.selectExpr(
                    f"greatest(0D, {', '.join(error_exprs)})"
                ).first()[0]
            )
            if error_exprs
            else 0.0
        )


def fit_whitening(
    rows: DataFrame,
    column: str = "embedding",
    components: int = 8,
    tolerance: float = 1e-13,
) -> WhiteningModel:
    """Fit a whitening model with up to ``components`` principal components on the vectors in ``column``.

    Residuals are at most ``tolerance`` times the largest variance. Vectors that are null or empty, or
    contain a null, NaN or infinity, are skipped. So are vectors that don't have the most common length
    (the longer length wins a tie). Duplicate rows are each counted, and other columns are ignored.
    Equal variances get an arbitrary orthonormal basis of their eigenspace. Zero-variance directions
    can't be whitened and are dropped, so identical vectors or an empty table produce no components.
    """
    if components < 1 or not 0 < tolerance < 1:
        raise ValueError("components must be positive and tolerance in (0, 1)")
    vectors_df = rows.select(
        F.col(quoted(column)).cast("array<double>").alias("vector")
    ).filter(is_valid_vector(F.col("vector")))
    length_counts_df = vectors_df.groupBy(F.size("vector").alias("length")).count()
    n, dimension = length_counts_df.agg(F.max(F.struct("count", "length"))).first()[
        0
    ] or (0, 0)
    empty_fit = (np.empty(0), np.empty((dimension, 0)), np.empty(0), 0)
    if not n:
        return WhiteningModel(0, np.empty(0), 0.0, *empty_fit)

    tiles_df = vectors_df.filter(F.size("vector") == dimension).mapInArrow(
        partial(_pack_tiles, dimension), "tile BINARY"
    )
    sum_tiles = partial(_total, stored(tiles_df, "vector-tiles"), dimension)
    # The second pass corrects rounding error in the initial mean, which matters for data far from the origin.
    approx_mean = sum_tiles(lambda tile: tile.sum(axis=0)) / n
    moments = (
        sum_tiles(
            lambda tile: np.append(
                (tile - approx_mean).sum(axis=0), np.square(tile - approx_mean).sum()
            )
        )
        / n
    )
    mean, total_variance = approx_mean + moments[:-1], float(
        moments[-1] - moments[:-1] @ moments[:-1]
    )
    if not math.isfinite(total_variance):
        raise OverflowError(
            "the variance of these vectors exceeds a double; scale them down"
        )
    if total_variance <= math.sqrt(_EPSILON) * moments[-1]:
        return WhiteningModel(n, mean, 0.0, *empty_fit)

    passes = 0

    def covariance_matmul(block: np.ndarray) -> np.ndarray:
        nonlocal passes
        passes += 1
        return sum_tiles(partial(_scatter_matmul, mean, block)).reshape(block.shape) / n

    values, axes, residuals = leading_eigenpairs(
        covariance_matmul, dimension, min(components, dimension), tolerance
    )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(values))])
    has_variance = values > max(tolerance, dimension * _EPSILON) * values[0]
    return WhiteningModel(
        n,
        mean,
        total_variance,
        values[has_variance],
        axes[:, has_variance],
        residuals[has_variance],
        passes,
    )
