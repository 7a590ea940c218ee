"""Running aggregates (prefix scans) per key, computed in parallel even within a single key.

A ``Scan`` defines how a set of state columns is updated from row to row. Any range of rows can be
summarised as one row with the same columns. Prepending that row to the next range as a *seed* resumes
the scan as if it had processed the whole earlier range. Seeds carry state both between the slices of a
hot key and between micro-batches. A seed's order columns are null.

The order columns must be unique within a key.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rillwork.functions.exact import ExactSum, exponents, extend_bins
from rillwork.functions.numbers import is_finite_sql
from rillwork.functions.sql import quoted
from rillwork.operators.ranking import top_k
from rillwork.plans.joins import union_by_name
from rillwork.plans.lineage import materialize
from rillwork.plans.slices import SLICE, SlicePlan

_PAIRWISE_OPERATORS = {F.sum: operator.add, F.min: F.least, F.max: F.greatest}
_PAIRWISE_OPERATORS |= {
    F.bit_and: lambda a, b: a.bitwiseAND(b),
    F.bit_or: lambda a, b: a.bitwiseOR(b),
}
_PAIRWISE_OPERATORS |= {F.bit_xor: lambda a, b: a.bitwiseXOR(b)}


def so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def last_rows(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Return the last row of each partition of an ordered window."""
    return (
        rows.withColumn("_last", F.lead(F.lit(False), 1, True).over(window))
        .filter("_last")
        .drop("_last")
    )


class Scan(ABC):
    columns: tuple[str, ...]

    # Whether ``summarise`` aggregates map-side, before the shuffle, and so can handle hot keys without slicing.
    combines_early = True

    @abstractmethod
    def accumulate(self, rows: DataFrame, window: WindowSpec) -> DataFrame:
        """Replace the state columns with their running values over the window."""

    @abstractmethod
    def summarise(
        self, rows: DataFrame, groups: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Return one row per group with its final state."""

    def with_previous(self, rows: DataFrame, window: WindowSpec) -> DataFrame:
        """Compute the running values and add the previous row's values as ``previous_<column>``."""
        lag_cols = {
            f"previous_{name}": F.lag(name).over(window) for name in self.columns
        }
        return self.accumulate(rows, window).withColumns(lag_cols)

    def along(self, seeded: DataFrame, slices: SlicePlan) -> DataFrame:
        """Scan each slice starting from its seed, then drop the seed rows."""
        return self.with_previous(seeded, slices.window).filter(
            F.isnotnull(slices.order[0])
        )

    @property
    def stored_columns(self) -> Sequence[str]:
        return self.columns

    def packed(self, states: DataFrame) -> DataFrame:
        """Convert states to the format stored between micro-batches."""
        return states

    def unpacked(self, stored: DataFrame | None) -> DataFrame | None:
        return stored


class TotalsScan(Scan):
    """A scan over ``exact_sums`` and columns that each use one aggregate, such as ``F.sum``, ``F.max`` or ``F.min``.

    An exact sum gains columns as new magnitudes arrive, so it is stored as a single array.
    """

    def __init__(self, *exact_sums: ExactSum, **combiners: Callable[[str], Column]):
        self._exact = exact_sums
        self._limbs = [column for total in exact_sums for column in total.columns]
        self.combiners = combiners | dict.fromkeys(self._limbs, F.sum)
        self.columns = tuple(self.combiners)

    def accumulate(self, rows, window):
        return self.over(rows, so_far(window))

    def summarise(self, rows, groups, order):
        return rows.groupBy(*groups).agg(*self.aggregates())

    def aggregates(self) -> list[Column]:
        return [combine(name).alias(name) for name, combine in self.combiners.items()]

    def over(self, rows: DataFrame, frame: WindowSpec, prefix: str = "") -> DataFrame:
        return rows.withColumns(
            {
                prefix + name: combine(name).over(frame)
                for name, combine in self.combiners.items()
            }
        )

    def of_two(self, name: str, left: str, right: str) -> Column:
        """Merge two columns of the same row using the combiner for ``name``. Either may be null."""
        return F.coalesce(
            _PAIRWISE_OPERATORS[self.combiners[name]](F.col(left), F.col(right)),
            left,
            right,
        ).alias(name)

    def renamed(self, prefix: str) -> TotalsScan:
        return TotalsScan(
            **{prefix + name: combine for name, combine in self.combiners.items()}
        )

    @property
    def stored_columns(self):
        return [name for name in self.columns if name not in self._limbs] + [
            total.name for total in self._exact
        ]

    def packed(self, states):
        if not self._exact:
            return states
        return states.withColumns(
            {total.name: total.packed() for total in self._exact}
        ).drop(*self._limbs)

    def unpacked(self, stored):
        for total in self._exact if stored is not None else ():
            stored = stored.withColumns(total.unpacked()).drop(total.name)
        return stored


def sums(*columns: str) -> TotalsScan:
    return TotalsScan(**dict.fromkeys(columns, F.sum))


class LatestValueScan(Scan):
    """Track the latest value. Each row overwrites the state, so the previous state is the previous row's value."""

    def __init__(self, column: str):
        self.columns = (column,)

    def accumulate(self, rows, window):
        return rows

    def summarise(self, rows, groups, order):
        (name,) = self.columns
        return rows.groupBy(*groups).agg(F.max_by(name, F.struct(*order)).alias(name))


class TopTwoScan(Scan):
    """Track the two highest values, including duplicates. Input rows hold their value in ``first`` only."""

    columns = ("first", "second")

    def accumulate(self, rows, window):
        previous_max = F.max("first").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        second_candidate = F.expr(
            "if(_leader IS NULL OR first IS NULL, NULL, least(_leader, first))"
        )
        return (
            rows.withColumn("_leader", previous_max)
            .withColumn(
                "second",
                F.max(F.greatest("second", second_candidate)).over(so_far(window)),
            )
            .withColumn("first", F.greatest("_leader", "first"))
            .drop("_leader")
        )

    def summarise(self, rows, groups, order):
        values = rows.select(
            *groups, F.explode(F.array("first", "second")).alias("_value")
        )
        top_two = top_k(values, groups, [F.desc_nulls_last("_value")], 2)
        second = F.expr("max(_value) FILTER (WHERE rank = 2)")
        return top_two.groupBy(*groups).agg(
            F.max("_value").alias("first"), second.alias("second")
        )


class LevelScan(Scan):
    """Track a running sum, ``level``, and its running minimum, ``low``.

    Input rows hold their delta in both columns. A counter that starts at zero and is clamped at
    zero equals ``level - min(low, 0)``, which lets that sequential rule be computed in parallel.
    Any ``sum_cols`` are summed in the same scan.
    """

    combines_early = False

    def __init__(self, *sum_cols: str):
        self.summed = sums(*sum_cols)
        self.columns = ("level", "low", *sum_cols)

    def accumulate(self, rows, window):
        return (
            self.summed.accumulate(rows, window)
            .withColumn("_reached", F.sum("level").over(so_far(window)))
            .withColumn(
                "low", F.expr("min(_reached - level + low)").over(so_far(window))
            )
            .withColumn("level", F.col("_reached"))
            .drop("_reached")
        )

    def summarise(self, rows, groups, order):
        window = Window.partitionBy(*groups).orderBy(*order)
        return last_rows(self.accumulate(rows, window), window).select(
            *groups, *self.columns
        )


def shift_to_next_slice(per_slice: DataFrame, slices: SlicePlan) -> DataFrame:
    """Reassign each slice's row to the next slice of the same key, dropping the last slice's row."""
    return per_slice.withColumn(SLICE, F.lead(SLICE).over(slices.across)).filter(
        f"{SLICE} IS NOT NULL"
    )


def compute_slice_seeds(
    sliced: DataFrame, slices: SlicePlan, scan: Scan
) -> DataFrame | None:
    """Compute the initial state for every slice of a hot key except the first."""
    if not slices.cuts:
        return None
    summaries = scan.summarise(
        sliced.filter(slices.is_cut), slices.groups, slices.order
    )
    return shift_to_next_slice(scan.accumulate(summaries, slices.across), slices)


def running(
    rows: DataFrame, slices: SlicePlan, scan: Scan, seeds: DataFrame | None = None
) -> DataFrame:
    """Return every row with its updated state, and the prior state in ``previous_<column>``.

    ``seeds`` holds the initial state, at most one row per key. The rows keep their slice
    number, so a later operation over ``slices.window`` needs no shuffle.
    """
    sliced = slices.assign(union_by_name(rows, seeds))
    return scan.along(
        union_by_name(sliced, compute_slice_seeds(sliced, slices, scan)), slices
    )


def scan_running_and_final(
    rows: DataFrame,
    slices: SlicePlan,
    scan: Scan,
    seeds: DataFrame | None,
    persist: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Compute ``running`` and ``scan_final`` from shared per-slice summaries, which are cached with ``persist``."""
    if not slices.cuts:
        return running(rows, slices, scan, seeds), scan_final(rows, slices, scan, seeds)
    sliced = slices.assign(union_by_name(rows, seeds))
    summaries = persist(scan.summarise(sliced, slices.groups, slices.order))
    slice_seeds = shift_to_next_slice(
        scan.accumulate(summaries.filter(slices.is_cut), slices.across), slices
    )
    return scan.along(union_by_name(sliced, slice_seeds), slices), scan.summarise(
        summaries, slices.keys, [SLICE]
    )


def scan_final(
    rows: DataFrame, slices: SlicePlan, scan: Scan, seeds: DataFrame | None = None
) -> DataFrame:
    """Return one row per key with its final state."""
    rows = union_by_name(rows, seeds)
    if scan.combines_early or not slices.cuts:
        return scan.summarise(rows, slices.keys, slices.order)
    return scan.summarise(
        scan.summarise(slices.assign(rows), slices.groups, slices.order),
        slices.keys,
        [SLICE],
    )


class Scanner:
    """Run scans over a static table. The streaming counterpart also carries per-key state across micro-batches.

    Operators that take a scanner can therefore use the same code for batch and streaming.
    """

    def running(
        self, rows: DataFrame, slices: SlicePlan, scan: Scan, one_per_key: bool = False
    ) -> DataFrame:
        """Run ``scan`` over ``rows``. With ``one_per_key``, the initial state needs no aggregation."""
        return running(rows, slices, scan)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Hint that ``rows`` will be read multiple times."""
        return rows

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to truncate the lineage before the next scan."""
        return materialize(rows, "scanned")

    def expect(self, row_count: int) -> None:
        """Hint that the next scan may receive ``row_count`` rows, which is more than the operator's input."""

    def within(self, name: str) -> Self:
        """Return a scanner scoped to ``name``, so that similar parts of an operator keep separate state."""
        return self

    def bins(
        self, rows: DataFrame | None, expressions: Mapping[str, str]
    ) -> dict[str, list[int]]:
        """Find the bins needed to sum each named SQL expression exactly, in one pass over ``rows`` if given."""
        exponent_lists = (
            [[]] * len(expressions)
            if rows is None
            else rows.agg(*map(exponents, expressions.values())).collect()[0]
        )
        return {
            name: self._widen(name, observed)
            for name, observed in zip(expressions, exponent_lists)
        }

    def _widen(self, name: str, observed_exponents: Sequence[int]) -> list[int]:
        return extend_bins([], observed_exponents)

    def live_values(
        self, changes: DataFrame, keys: Sequence[str], value: str, copies: str
    ) -> DataFrame | None:
        """Return the prior ``copies`` of each value for the keys in ``changes``. A static table has no prior state."""
        return None


class FiniteSum(TotalsScan):
    """Track the row count (``cnt``), the count of finite values (``numbers``) and the exact sum of those values.

    ``scanner`` inspects ``rows``, if given, for the magnitudes of the values. ``extra_combiners`` adds more columns.
    """

    def __init__(
        self,
        rows: DataFrame | None,
        value: str,
        scanner: Scanner = Scanner(),
        **extra_combiners: Callable,
    ):
        self.exact = ExactSum(
            "_sum", tuple(scanner.bins(rows, {"sum": quoted(value)})["sum"])
        )
        super().__init__(self.exact, cnt=F.sum, numbers=F.sum, **extra_combiners)
        self.limbs = self.exact.parts(quoted(value))
        parts = {
            "cnt": "1L",
            "numbers": f"if({is_finite_sql(quoted(value))}, 1L, 0L)",
            **self.limbs,
        }
        self.parts = {name: F.expr(part) for name, part in parts.items()}

    def of(self, rows: DataFrame) -> DataFrame:
        """Add columns holding each row's contribution to the counts and the sum."""
        return rows.withColumns(self.parts)

    def total(self) -> Column:
        return F.expr(self.exact.total_sql(str))

    def mean(self, prefix: str = "") -> Column:
        """Compute the mean from the aggregated columns named with ``prefix``; null if there are no finite values."""
        return F.expr(
            f"if({prefix}numbers > 0, {self.exact.mean_sql(f'{prefix}numbers', prefix)}, NULL)"
        )
