"""Exact sums and sums of squares of finite doubles, stored as integer columns that Spark aggregates natively.

Floating-point addition rounds, so a plain sum depends on partitioning and batch boundaries. Here each
value is split into limbs at fixed powers of two (see ``functions.limbs``), with one column per bin that
the data occupies: four or five for typical measurements, and 106 if it spans all exponents. Limbs add
and subtract without rounding, in both grouped and window aggregations, for over a trillion rows per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rillwork.functions import limbs
from rillwork.functions.limbs import BINS_PER_DOUBLE, BITS, LOWEST_BIN
from rillwork.functions.numbers import is_finite_sql

# Spark is slow to plan longer addition chains, so those use an array aggregate over the same terms in the same order.
_MAX_CHAIN_LENGTH = 12
# Sums are rounded in groups, formed by bucketing their lowest and highest bins at this width.
_BIN_GROUP_WIDTH = 8


def exponents(value: str) -> Column:
    """Collect the distinct binary exponents of a SQL expression (about 2,100 at most), which determine its bins."""
    return F.expr(
        f"collect_set(if({is_finite_sql(value)}, floor(log2(abs({value}))), NULL))"
    )


def extend_bins(bins: Sequence[int], observed_exponents: Iterable[int]) -> list[int]:
    """Return ``bins`` followed by any new bins the exponents require, allowing for log2 being off by one."""
    required_bins = {
        bin_id
        for exponent in observed_exponents
        for bin_id in range((exponent - 53) // BITS, (exponent + 1) // BITS + 1)
    }
    return list(
        dict.fromkeys(
            [*bins, *sorted(bin_id for bin_id in required_bins if bin_id >= LOWEST_BIN)]
        )
    ) or [0]


def _scaled_sql(value: str, bin_shift: int) -> str:
    """Scale by ``2 ** (BITS * bin_shift)`` in two steps, since the full factor may be out of range for a double."""
    half_factor = 2.0 ** (BITS // 2 * bin_shift)
    return f"({value} * {half_factor!r}D * {half_factor!r}D)"


def _limb_sql(value: str, bin_id: int) -> str:
    scaled = _scaled_sql(value, -bin_id)
    return f"""CASE WHEN abs({scaled}) < {2.0**63!r}D THEN bigint({scaled}) % {1 << BITS}
        WHEN abs({scaled}) < {2.0**73!r}D THEN bigint({scaled} / 1024) % {1 << (BITS - 10)} * 1024 ELSE 0L END"""


def _group_by_magnitude(
    min_bins: np.ndarray, max_bins: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(indices, lowest bin)`` for rows with similar bin ranges, so an outlier doesn't slow down other sums."""
    group_keys = (min_bins + _BIN_GROUP_WIDTH // 2) // _BIN_GROUP_WIDTH * 1024 + (
        max_bins + _BIN_GROUP_WIDTH // 2
    ) // _BIN_GROUP_WIDTH
    for key in np.unique(group_keys):
        indices = np.flatnonzero(group_keys == key)
        yield indices, int(min_bins[indices].min())


@dataclass(frozen=True)
class ExactSum:
    """The limb columns of one exact sum. Bins are append-only, so state stored with fewer bins stays valid.

    Methods that take a ``prefix`` read the aggregated columns whose names start with it.
    """

    name: str
    bins: tuple[int, ...]

    @property
    def columns(self) -> list[str]:
        return [f"{self.name}_{i}" for i in range(len(self.bins))]

    def parts(self, value: str) -> dict[str, str]:
        """Return the SQL for each limb of the double expression ``value``. Null, NaN and infinities contribute zero."""
        return {
            column: _limb_sql(value, bin_id)
            for column, bin_id in zip(self.columns, self.bins)
        }

    @property
    def squares(self) -> ExactSum:
        """The sum of squares of the same values."""
        bins = (bin_id + carry for bin_id in self._products for carry in (0, 1))
        return ExactSum(f"{self.name}_squared", tuple(dict.fromkeys(bins)))

    def square_parts(self) -> dict[str, str]:
        """Return the SQL for a row's contribution to each ``squares`` column, computed from its ``parts``."""
        products, squares = self._products, self.squares
        return {
            column: f"({products.get(bin_id, '0L')}) % {1 << BITS} + shiftright({products.get(bin_id - 1, 0)}, {BITS})"
            for column, bin_id in zip(squares.columns, squares.bins)
        }

    @property
    def _products(self) -> dict[int, str]:
        terms_by_bin = {}
        bin_columns = list(zip(self.bins, self.columns))
        for i, (bin_id, column) in enumerate(bin_columns):
            for other_bin, other_column in bin_columns[: i + 1]:
                if abs(bin_id - other_bin) < BINS_PER_DOUBLE:
                    terms_by_bin.setdefault(bin_id + other_bin, []).append(
                        f"{1 + (column != other_column)} * {column} * {other_column}"
                    )
        return {bin_id: " + ".join(terms) for bin_id, terms in terms_by_bin.items()}

    def listed(self, prefix: str = "") -> Column:
        return F.expr(
            f"array({', '.join(f'coalesce({prefix}{column}, 0L)' for column in self.columns)})"
        )

    def packed(self, prefix: str = "") -> Column:
        """Pack the limb columns into one array, so the schema stays the same when bins are added."""
        return self.listed(prefix)

    def unpacked(self) -> dict[str, Column]:
        return {
            column: F.expr(f"coalesce(get({self.name}, {i}), 0L)")
            for i, column in enumerate(self.columns)
        }

    def total_sql(self, limb_expr: Callable[[str], str]) -> str:
        """Return SQL combining the limbs ``limb_expr(column)`` into a double, to about 1 ULP. Empty bins have no effect."""
        highest_first = sorted(zip(self.bins, self.columns), reverse=True)
        terms = [
            _scaled_sql(f"double({limb_expr(column)})", bin_id)
            for bin_id, column in highest_first
        ]
        if len(terms) > _MAX_CHAIN_LENGTH:
            return f"aggregate(array({', '.join(terms)}), 0D, (total, term) -> total + term)"
        return f"({' + '.join(terms)})"

    def mean_sql(self, count: str, prefix: str = "") -> str:
        """Return SQL for the mean, to about 1 ULP. It is exact for equal values and finite even if the total overflows."""
        total = self.total_sql(lambda column: prefix + column)
        limbwise_mean = self.total_sql(
            lambda column: f"{prefix}{column} div {count} + {prefix}{column} % {count} / {count}"
        )
        remainders = ", ".join(
            f"abs({prefix}{column} % {count})" for column in self.columns
        )
        return f"if(greatest(0L, {remainders}) > 0 AND abs({total}) < double('inf'), {total} / {count}, {limbwise_mean})"

    def nearest_quotient(self, divisor: Column, prefix: str = "") -> Column:
        """Divide the exact total by ``divisor`` and round to the nearest double, so equal results are bit-identical."""

        @F.arrow_udf("double")
        def nearest_quotient(sums: pa.Array, divisors: pa.Array) -> pa.Array:
            return pa.array(
                self.quotients(self.held(sums), divisors.fill_null(1).to_numpy())
            )

        return nearest_quotient(self.listed(prefix), divisor)

    def nearest_spread(
        self, count: Column, ddof: int, take_sqrt: bool, prefix: str = ""
    ) -> Column:
        """Return the variance with divisor ``count - ddof`` as the nearest double, or its square root if ``take_sqrt``."""
        sum_of_squares = self.squares

        @F.arrow_udf("double")
        def nearest_spread(
            sums: pa.Array, squares: pa.Array, counts: pa.Array
        ) -> pa.Array:
            limb_arrays = self.held(sums), sum_of_squares.held(squares)
            return pa.array(
                self.spreads(
                    *limb_arrays, counts.fill_null(0).to_numpy(), ddof, take_sqrt
                )
            )

        return nearest_spread(self.listed(prefix), sum_of_squares.listed(prefix), count)

    def quotients(self, sums: np.ndarray, divisors: np.ndarray) -> np.ndarray:
        """Compute ``nearest_quotient`` on NumPy limb arrays as returned by ``held``."""
        result = np.zeros(len(divisors))
        divisors = np.maximum(divisors, 1)
        for indices, low in _group_by_magnitude(*self._ends(sums)):
            result[indices] = limbs.quotients(
                self._from_bin(low, sums[:, indices]), low, divisors[indices]
            )
        return result

    def spreads(
        self,
        sums: np.ndarray,
        squares: np.ndarray,
        counts: np.ndarray,
        ddof: int,
        take_sqrt: bool,
    ) -> np.ndarray:
        """Compute ``nearest_spread`` on NumPy limb arrays as returned by ``held``."""
        sum_of_squares = self.squares
        result, (min_bins, max_bins) = np.zeros(len(counts)), sum_of_squares._ends(
            squares
        )
        for indices, low in _group_by_magnitude(
            np.minimum(self._ends(sums)[0], min_bins // 2), max_bins // 2
        ):
            matrices = self._from_bin(low, sums[:, indices]), sum_of_squares._from_bin(
                2 * low, squares[:, indices]
            )
            result[indices] = limbs.spreads(
                *matrices, low, counts[indices], ddof, take_sqrt
            )
        return result

    def split(self, values: np.ndarray) -> np.ndarray:
        """Split doubles into limbs like ``parts``, in the array layout returned by ``held``."""
        value_bins, value_limbs = limbs.split(
            np.where(np.isfinite(values), values, 0.0)
        )
        return np.stack(
            [(value_limbs * (value_bins == bin_id)).sum(axis=0) for bin_id in self.bins]
        )

    def multiplied(
        self,
        left: ExactSum,
        left_limbs: np.ndarray,
        right: ExactSum,
        right_limbs: np.ndarray,
    ) -> np.ndarray:
        """Multiply two ``split`` results elementwise into limbs of this sum, which must have the required bins."""
        row_by_bin = {bin_id: row for row, bin_id in enumerate(self.bins)}
        products_by_bin = {}
        nonzero_limbs = [
            [pair for pair in zip(factor.bins, rows) if pair[1].any()]
            for factor, rows in ((left, left_limbs), (right, right_limbs))
        ]
        for (bin_id, limb), (other_bin, other_limb) in product(*nonzero_limbs):
            if (
                product_bin := bin_id + other_bin
            ) in row_by_bin and product_bin + 1 in row_by_bin:
                products_by_bin[product_bin] = (
                    products_by_bin.get(product_bin, 0) + limb * other_limb
                )
        result = np.zeros((len(self.bins), left_limbs.shape[1]), np.int64)
        for bin_id, bin_product in products_by_bin.items():
            result[row_by_bin[bin_id]] += bin_product & ((1 << BITS) - 1)
            result[row_by_bin[bin_id + 1]] += bin_product >> BITS
        return result

    def matrix(self, limb_array: np.ndarray) -> np.ndarray:
        rows = np.array(self.bins) - min(self.bins)
        matrix = np.zeros((rows.max() + 1, limb_array.shape[1]), np.int64)
        matrix[rows] = limb_array
        return matrix

    def held(self, limb_lists: pa.Array) -> np.ndarray:
        """Convert Arrow limb lists to a NumPy array with one row per bin, in ``bins`` order, and one column per sum."""
        return np.ascontiguousarray(
            pc.list_flatten(limb_lists)
            .to_numpy()
            .reshape(len(limb_lists), len(self.bins))
            .T
        )

    def _ends(self, limb_array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowest and highest nonzero bin of each sum."""
        bins = np.array(self.bins)[:, None]
        return np.where(limb_array, bins, bins.max()).min(axis=0), np.where(
            limb_array, bins, bins.min()
        ).max(axis=0)

    def _from_bin(self, low: int, limb_array: np.ndarray) -> np.ndarray:
        """Build the ``matrix`` from bin ``low`` to the highest nonzero bin. All limbs below ``low`` must be zero."""
        is_used = limb_array.any(axis=1)
        rows = np.array(self.bins)[is_used] - low
        matrix = np.zeros((rows.max(initial=0) + 1, limb_array.shape[1]), np.int64)
        matrix[rows] = limb_array[is_used]
        return matrix
