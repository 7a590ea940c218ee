"""Decompose SQL aggregates into partial and final aggregation steps.

Each row produces a few partial columns that merge by sum, min or max, in any order and grouping, and
the final result is computed from the merged columns. The same representation is used for open window
state, the panes of a frame and a group's running aggregate. Floating-point sums are exact, so results
do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructType,
)

from rillwork.functions.exact import ExactSum
from rillwork.functions.pairs import SQUARES_NEEDED, ExactPairSums
from rillwork.operators.scans import TotalsScan
from rillwork.plans.statements import Call

# Maps each function to its delta degrees of freedom (ddof) and whether it takes the square root.
_VARIANCE_AGGREGATES = {
    "VarianceSamp": (1, False),
    "VariancePop": (0, False),
    "StddevSamp": (1, True),
    "StddevPop": (0, True),
}
_COUNT_AGGREGATES = ("Count", "CountIf", "RegrCount", "RowNumber")
_SUM_AGGREGATES = ("Sum", "Average", *_VARIANCE_AGGREGATES)
_MIN_MAX_AGGREGATES = {
    "Min": F.min,
    "Max": F.max,
    "BoolAnd": F.min,
    "BoolOr": F.max,
    "MinBy": F.min,
    "MaxBy": F.max,
}
_POSITIONAL_AGGREGATES = {"First": F.min, "AnyValue": F.min, "Last": F.max}
_BITWISE_AGGREGATES = {
    "BitAndAgg": F.bit_and,
    "BitOrAgg": F.bit_or,
    "BitXorAgg": F.bit_xor,
}
_MERGE_FUNCTIONS = _MIN_MAX_AGGREGATES | _POSITIONAL_AGGREGATES | _BITWISE_AGGREGATES

# True for a row that emits no output and only adds its partials to the row with the same sort key. Otherwise null.
ADDEND = "_addend"

BinResolver = Callable[[Mapping[str, str]], Mapping[str, Sequence[int]]]


def is_additive(call: Call) -> bool:
    is_summed = call.function in (*_SUM_AGGREGATES, *SQUARES_NEEDED) and isinstance(
        call.result_type, NumericType
    )
    return is_summed or call.function in _COUNT_AGGREGATES


def can_split(call: Call) -> bool:
    """Return whether the call supports partial aggregation. DISTINCT requires weights that count each value only once."""
    return is_additive(call) or (
        call.function in _MERGE_FUNCTIONS
        and "map<" not in call.result_type.simpleString()
    )


def can_merge(call: Call) -> bool:
    """Return whether the partials of any two sets of rows can be merged into the partials of their union."""
    return can_split(call) and not (
        call.distinct and (is_additive(call) or call.function == "BitXorAgg")
    )


def can_retract(call: Call) -> bool:
    return is_additive(call) or (
        call.function in _MIN_MAX_AGGREGATES and can_split(call)
    )


@dataclass
class AdditiveAccumulator:
    """The count and sums shared by all additive aggregates over the same inputs.

    The sums cover the first argument. For a bivariate statistic, ``partner`` holds the sums of the second.
    """

    name: str
    arguments: tuple[str, ...]
    counts_if: str
    distinct: bool
    functions: set[str] = field(default_factory=set)
    of_type: DataType | None = None
    exact: ExactSum | None = None
    partner: AdditiveAccumulator | None = field(default=None, repr=False, compare=False)

    @property
    def weight(self) -> str:
        """The name of the row weight column: 1 to include a row, 0 to ignore it, or -1 to retract it."""
        return f"{self.name}_weight"

    @property
    def has_plain_sum(self) -> bool:
        if isinstance(self.of_type, DecimalType):
            return bool(self.functions & set(_SUM_AGGREGATES))
        return isinstance(self.of_type, IntegralType) and "Sum" in self.functions

    @property
    def has_exact_sum(self) -> bool:
        remaining_functions = self.functions & set(_SUM_AGGREGATES) - (
            {"Sum"} if self.has_plain_sum else set()
        )
        return bool(remaining_functions) and not isinstance(self.of_type, DecimalType)

    @property
    def number(self) -> str:
        """The name of the column that holds ``number_sql`` in rows shuffled without their limb columns."""
        return f"{self.name}_number"

    @property
    def number_sql(self) -> str:
        return f"if({self.counts_if}, double({self.arguments[0]}), NULL)"

    @property
    def has_squares(self) -> bool:
        return bool(self.functions & set(_VARIANCE_AGGREGATES))

    @property
    def pair(self) -> ExactPairSums:
        return ExactPairSums(self.exact, self.partner.exact)

    @property
    def exact_sums(self) -> list[ExactSum]:
        sums = (
            [self.exact, *[self.exact.squares] * self.has_squares] if self.exact else []
        )
        return [*sums, self.pair.products] if self.partner else sums

    def parts(self) -> dict[str, str]:
        """Return SQL for what a row of weight 1 adds to each partial column. The limb columns must already exist."""
        partials = {f"{self.name}_count": "1L"}
        if self.has_plain_sum:
            sum_type = (
                f"decimal(38, {self.of_type.scale})"
                if isinstance(self.of_type, DecimalType)
                else "bigint"
            )
            partials[f"{self.name}_total"] = f"cast({self.arguments[0]} AS {sum_type})"
        if self.exact:
            # Count NaN as both +inf and -inf, since their sum is NaN.
            value = f"double({self.arguments[0]})"
            partials[f"{self.name}_up"] = f"if({value} >= double('inf'), 1L, 0L)"
            partials[f"{self.name}_down"] = f"if(-{value} >= double('inf'), 1L, 0L)"
            partials |= {column: column for column in self.exact.columns}
            partials |= self.exact.square_parts() if self.has_squares else {}
            partials |= self.pair.parts() if self.partner else {}
        return partials

    def rounded(self, function: str) -> str | None:
        """Return the column name for the result of ``nearest``, or None if the function does not use exact sums."""
        is_plain = (
            not self.exact
            or function in _COUNT_AGGREGATES
            or (function == "Sum" and self.has_plain_sum)
        )
        return None if is_plain else f"{self.name}_nearest_{function}"

    def nearest(
        self, function: str, counts: np.ndarray, limbs_by_sum: Mapping[str, np.ndarray]
    ) -> pa.Array:
        """Evaluate the function over the finite values, given the limbs of each exact sum keyed by its name."""
        if function in SQUARES_NEEDED:
            return self.pair.measures(function, counts, limbs_by_sum)
        sums = limbs_by_sum[self.exact.name]
        if function in _VARIANCE_AGGREGATES:
            return pa.array(
                self.exact.spreads(
                    sums,
                    limbs_by_sum[self.exact.squares.name],
                    counts,
                    *_VARIANCE_AGGREGATES[function],
                )
            )
        return pa.array(
            self.exact.quotients(
                sums, np.ones_like(counts) if function == "Sum" else counts
            )
        )

    def result(self, function: str, prefix: str, is_rounded: bool) -> Column:
        base_name = prefix + self.name
        count, (ddof, is_stddev) = f"{base_name}_count", _VARIANCE_AGGREGATES.get(
            function, (0, False)
        )
        if function in _COUNT_AGGREGATES:
            return F.expr(f"coalesce({count}, 0L)")
        if function in SQUARES_NEEDED:
            return self._result_of_pair(function, prefix, is_rounded)
        if function == "Sum" and self.has_plain_sum:
            return F.expr(f"if({count} > 0, {base_name}_total, NULL)")
        if not self.exact:
            total = f"cast({base_name}_total AS decimal({min(self.of_type.precision + 13, 38)}, {self.of_type.scale}))"
            return F.expr(f"try_divide({total}, cast({count} AS decimal(14, 0)))")
        if is_rounded:
            finite = F.col(prefix + self.rounded(function))
        elif function in _VARIANCE_AGGREGATES:
            finite = self.exact.nearest_spread(F.col(count), ddof, is_stddev, prefix)
        elif function == "Sum":
            finite = F.expr(self.exact.total_sql(lambda column: prefix + column))
        else:
            finite = F.expr(self.exact.mean_sql(count, prefix))
        non_finite = f"if({base_name}_up > 0, double('inf'), 0D) - if({base_name}_down > 0, double('inf'), 0D)"
        non_finite = F.expr(
            "double('nan')" if function in _VARIANCE_AGGREGATES else non_finite
        )
        result = F.when(
            F.expr(f"{base_name}_up + {base_name}_down > 0"), non_finite
        ).otherwise(finite)
        return F.when(F.col(count) > ddof, result)

    def _result_of_pair(self, function: str, prefix: str, is_rounded: bool) -> Column:
        """Return a bivariate statistic, or NaN if any input is non-finite.

        A regression on a constant ``x`` is null regardless of ``y``.
        """
        count = F.col(f"{prefix}{self.name}_count")
        ddof = int(function in ("CovSample", "Corr"))
        y_non_finite, x_non_finite = (
            F.expr(f"{prefix}{acc.name}_up + {prefix}{acc.name}_down > 0")
            for acc in (self, self.partner)
        )
        finite = (
            F.col(prefix + self.rounded(function))
            if is_rounded
            else self.pair.nearest(function, count, prefix)
        )
        nan = F.expr("double('nan')")
        nan_or_null = finite + nan if function.startswith("Regr") else nan
        return F.when(
            count > ddof,
            F.when(x_non_finite, nan).when(y_non_finite, nan_or_null).otherwise(finite),
        )


class Partials(TotalsScan):
    """A scan over the partial aggregates of ``calls``, for input columns with the given ``schema``.

    ``order`` determines which row is first or last. ``resolve_bins`` receives a name and SQL expression for
    each summed floating-point value and returns the bins its exact sum needs. ``extra_combiners`` adds
    further columns to merge.
    """

    def __init__(
        self,
        calls: Mapping[str, Call],
        schema: StructType,
        order: Sequence[str],
        resolve_bins: BinResolver,
        **extra_combiners: Callable,
    ):
        self.calls = dict(calls)
        self._types = schema
        self._order = order
        self._tally_of = {}
        accumulators = {}

        def register_accumulator(
            name: str, call: Call, arguments: tuple[str, ...], function: str
        ) -> AdditiveAccumulator:
            conditions = [
                arg if function == "CountIf" else f"{arg} IS NOT NULL"
                for arg in arguments
            ]
            signature = (
                arguments,
                f"({' AND '.join([*conditions, call.condition or 'true'])}) IS TRUE",
                call.distinct,
            )
            acc = accumulators.setdefault(
                signature, AdditiveAccumulator(f"{name}_tally", *signature)
            )
            acc.functions.add(function)
            acc.of_type = schema[arguments[0]].dataType if arguments else None
            return acc

        for name, call in calls.items():
            if call.function in SQUARES_NEEDED:
                y_function, x_function = (
                    "VariancePop" if needed else "Average"
                    for needed in SQUARES_NEEDED[call.function]
                )
                self._tally_of[name] = register_accumulator(
                    name, call, call.arguments, y_function
                )
                self._tally_of[name].partner = register_accumulator(
                    f"{name}_second", call, call.arguments[::-1], x_function
                )
            elif is_additive(call):
                self._tally_of[name] = register_accumulator(
                    name, call, call.arguments, call.function
                )
        self.tallies = list(accumulators.values())
        exact_accs = [acc for acc in self.tallies if acc.has_exact_sum]
        bins_by_name = (
            resolve_bins({acc.name: acc.number_sql for acc in exact_accs})
            if exact_accs
            else {}
        )
        for acc in exact_accs:
            acc.exact = ExactSum(f"{acc.name}_sum", tuple(bins_by_name[acc.name]))
        self.unsummed = {
            f"{name}_part": call
            for name, call in calls.items()
            if not is_additive(call)
        }
        combiners = {
            name: _MERGE_FUNCTIONS[call.function]
            for name, call in self.unsummed.items()
        }
        combiners |= {column: F.sum for acc in self.tallies for column in acc.parts()}
        super().__init__(
            *[exact for acc in exact_accs for exact in acc.exact_sums],
            **combiners,
            **extra_combiners,
        )

    def weighed(self, df: DataFrame, sign: str = "1") -> DataFrame:
        """Add each accumulator's weight column: ``sign`` for rows that match its condition, otherwise 0."""
        return df.withColumns(
            {
                acc.weight: F.expr(f"if({acc.counts_if}, {sign}, 0)")
                for acc in self.tallies
            }
        )

    def of(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select ``passthrough_cols`` followed by each row's partials, first adding weights if they are missing."""
        if self.tallies and self.tallies[0].weight not in df.columns:
            df = self.weighed(df)
        limb_exprs = [
            acc.exact.parts(acc.number_sql) for acc in self.tallies if acc.exact
        ]
        addend_cols = [ADDEND] if ADDEND in df.columns else []
        partial_exprs = [
            f"{self._part_sql(call, bool(addend_cols))} AS {name}"
            for name, call in self.unsummed.items()
        ]
        for acc in self.tallies:
            signed_template = f"CASE {acc.weight} WHEN 1 THEN {{0}} WHEN -1 THEN -({{0}}) ELSE 0Y END AS {{1}}"
            partial_exprs += [
                signed_template.format(expr, name) for name, expr in acc.parts().items()
            ]
        with_limbs = df.selectExpr(
            "*",
            *[
                f"{expr} AS {name}"
                for exprs in limb_exprs
                for name, expr in exprs.items()
            ],
        )
        return with_limbs.selectExpr(*passthrough_cols, *addend_cols, *partial_exprs)

    def accumulate(self, df, window):
        if ADDEND not in df.columns:
            return super().accumulate(df, window)
        addends_first = window.orderBy(*self._order, F.desc(ADDEND))
        return (
            super().accumulate(df, addends_first).filter(F.isnull(ADDEND)).drop(ADDEND)
        )

    def without(self, columns: Collection[str]) -> TotalsScan:
        """Return a copy of this scan that excludes ``columns``."""
        scan = copy.copy(self)
        scan.combiners = {
            name: combiner
            for name, combiner in self.combiners.items()
            if name not in columns
        }
        scan.columns = tuple(scan.combiners)
        return scan

    @property
    def rounded(self) -> dict[str, tuple[AdditiveAccumulator, str]]:
        """The result columns computed from exact sums, each mapped to its accumulator and function."""
        candidates = [
            (acc, self.calls[name].function) for name, acc in self._tally_of.items()
        ]
        return {
            column: (acc, function)
            for acc, function in candidates
            if (column := acc.rounded(function))
        }

    def results(self, prefix: str = "", is_rounded: bool = False) -> dict[str, Column]:
        """Return each call's final aggregate, computed from the merged partial columns named with ``prefix``.

        Floating-point sums and means are computed in the JVM and are accurate to about one ULP. Variances are
        correctly rounded, as are the precomputed ``RunningSums`` columns that are used when ``is_rounded`` is set.
        """
        results = {}
        for name, acc in self._tally_of.items():
            results[name] = acc.result(self.calls[name].function, prefix, is_rounded)
        for column, call in self.unsummed.items():
            is_wrapped = call.function in ("MinBy", "MaxBy", *_POSITIONAL_AGGREGATES)
            results[column.removesuffix("_part")] = F.col(
                f"{prefix}{column}.chosen" if is_wrapped else prefix + column
            )
        return {
            name: result.cast(self.calls[name].result_type)
            for name, result in results.items()
        }

    def _part_sql(self, call: Call, has_addends: bool) -> str:
        expr = call.arguments[0]
        conditions = [call.condition or "true", *[f"{ADDEND} IS NULL"] * has_addends]
        if isinstance(self._types[expr].dataType, (DoubleType, FloatType)):
            # Normalize -0.0 to 0.0: they compare equal, so the one returned would otherwise depend on partitioning.
            expr = f"{expr} + 0F"
        if call.function in ("MinBy", "MaxBy", *_POSITIONAL_AGGREGATES):
            conditions += [f"{call.arguments[-1]} IS NOT NULL"] * (
                call.skips_nulls or call.function not in _POSITIONAL_AGGREGATES
            )
            expr = f"struct({', '.join(call.arguments[1:] or self._order)}, {expr} AS chosen)"
        return f"if({' AND '.join(conditions)}, {expr}, NULL)"
