"""Covariance, correlation and linear regression of two double columns, from exact sums of products.

The textbook formulas suffer from catastrophic cancellation when values are far from zero, as epoch
seconds are. Here the subtraction uses integers and only the result is rounded. A row can therefore be
retracted with no residual error, and a point on the fitted line leaves the slope and intercept unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rillwork.functions import limbs
from rillwork.functions.exact import ExactSum
from rillwork.functions.limbs import BITS

# Maps each bivariate statistic to whether it needs the sum of squares of (y, x).
SQUARES_NEEDED = {
    "CovPopulation": (False, False),
    "CovSample": (False, False),
    "Corr": (True, True),
    "RegrSlope": (False, True),
    "RegrIntercept": (False, True),
}


class _ProductSum(ExactSum):
    """A sum of products. Either factor may gain bins later, so limbs are stored by bin rather than by position."""

    def packed(self, prefix: str = "") -> Column:
        return F.arrays_zip(
            F.lit(list(self.bins)).alias("bin"), self.listed(prefix).alias("limb")
        )

    def unpacked(self) -> dict[str, Column]:
        lookup_template = (
            f"coalesce(try_element_at(map_from_entries({self.name}), {{}}), 0L)"
        )
        return {
            column: F.expr(lookup_template.format(bin_id))
            for column, bin_id in zip(self.columns, self.bins)
        }


@dataclass(frozen=True)
class ExactPairSums:
    """Exact sums of two variables over the same rows. In regressions, ``y`` is the dependent variable."""

    y: ExactSum
    x: ExactSum

    @property
    def products(self) -> ExactSum:
        bins = sorted(
            {sum(offsets) for offsets in product(self.y.bins, self.x.bins, (0, 1))}
        )
        return _ProductSum(f"{self.y.name}_products", tuple(bins))

    def parts(self) -> dict[str, str]:
        """Return the SQL for a row's contribution to each ``products`` column, computed from its y and x limbs."""
        terms_by_bin, products = {}, self.products
        for (y_bin, y), (x_bin, x) in product(
            zip(self.y.bins, self.y.columns), zip(self.x.bins, self.x.columns)
        ):
            terms_by_bin.setdefault(y_bin + x_bin, []).append(f"{y} * {x}")
        sql_by_bin = {
            bin_id: f"({' + '.join(terms)})" for bin_id, terms in terms_by_bin.items()
        }
        return {
            column: f"{sql_by_bin.get(bin_id, '0L')} % {1 << BITS} + {sql_by_bin.get(bin_id - 1, '0L')} div {1 << BITS}"
            for column, bin_id in zip(products.columns, products.bins)
        }

    def nearest(self, statistic: str, count: Column, prefix: str = "") -> Column:
        """Compute ``statistic`` over the finite values, or null where it would divide by a zero variance."""
        sums = self._sums(statistic)

        @F.arrow_udf("double")
        def compute_statistic(counts: pa.Array, limb_struct: pa.Array) -> pa.Array:
            limbs_by_name = {
                exact_sum.name: exact_sum.held(field)
                for exact_sum, field in zip(sums, limb_struct.flatten())
            }
            return self.measures(
                statistic, counts.fill_null(0).to_numpy(), limbs_by_name
            )

        return compute_statistic(
            count,
            F.struct(
                *[
                    exact_sum.listed(prefix).alias(f"sum{i}")
                    for i, exact_sum in enumerate(sums)
                ]
            ),
        )

    def measures(
        self,
        statistic: str,
        counts: np.ndarray,
        limbs_by_name: Mapping[str, np.ndarray],
    ) -> pa.Array:
        """Compute ``nearest`` on NumPy limb arrays (see ``ExactSum.held``) keyed by sum name."""
        matrices = [
            exact_sum.matrix(limbs_by_name[exact_sum.name])
            for exact_sum in self._sums(statistic)
        ]
        return pa.array(self._measure(statistic, counts, *matrices), from_pandas=True)

    def _sums(self, statistic: str) -> list[ExactSum]:
        squares = [
            exact_sum.squares
            for exact_sum, needed in zip((self.y, self.x), SQUARES_NEEDED[statistic])
            if needed
        ]
        return [self.y, self.x, self.products, *squares]

    def _measure(
        self, statistic: str, counts: np.ndarray, *matrices: np.ndarray
    ) -> np.ndarray:
        (y, x, xy, *squares), y_low, x_low = (
            matrices,
            min(self.y.bins),
            min(self.x.bins),
        )
        scaled_cov = limbs.determinants(counts[None], xy, x, y)
        if not squares:
            divisors = np.maximum([counts, counts - (statistic == "CovSample")], 1)
            return limbs.quotients(scaled_cov, x_low + y_low, *divisors)
        scaled_var_x = limbs.determinants(counts[None], squares[-1], x, x)
        if statistic == "RegrSlope":
            return limbs.divide_limbs(scaled_cov, scaled_var_x, y_low - x_low)
        if statistic == "RegrIntercept":
            return limbs.divide_limbs(
                limbs.determinants(y, squares[-1], x, xy), scaled_var_x, y_low
            )
        return limbs.cosine_similarities(
            scaled_cov, scaled_var_x, limbs.determinants(counts[None], squares[0], y, y)
        )
