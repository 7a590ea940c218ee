"""Exact running sums per key, and the double-precision results derived from them.

A linear regression needs about fifty limbs. Stored as columns on every row, they would all be shuffled, sorted,
summed and lagged by a window. Instead, rows are shuffled with their inputs and weights, and only pre-aggregated
rows carry limbs. An Arrow UDF after the window then splits, sums and rounds once per row.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.operators.partials import ADDEND, Partials, AdditiveAccumulator
from rillwork.operators.scans import Scan, so_far
from rillwork.plans.slices import SlicePlan

_CARRY_IN = "_brought"
_SEED = "_seed"


def _compute_row_limbs(
    accumulators: Sequence[AdditiveAccumulator], batch: pa.RecordBatch
) -> np.ndarray:
    """Compute each row's weighted contribution to the limbs of all ``exact_sums``."""
    limbs_by_name = {
        acc.name: acc.exact.split(batch[acc.number].fill_null(0).to_numpy())
        for acc in accumulators
    }
    weighted = []
    for acc in accumulators:
        operand = (acc.exact, limbs_by_name[acc.name])
        parts = [limbs_by_name[acc.name]]
        parts += (
            [acc.exact.squares.multiplied(*operand, *operand)]
            if acc.has_squares
            else []
        )
        parts += [
            acc.pair.products.multiplied(
                *operand, other.exact, limbs_by_name[other.name]
            )
            for other in [acc.partner]
            if other
        ]
        weighted.append(
            np.concatenate(parts) * batch[acc.weight].fill_null(0).to_numpy()
        )
    return np.concatenate(weighted)


def _segmented_cumsum(
    limbs: np.ndarray, is_group_start: np.ndarray, carry: np.ndarray
) -> np.ndarray:
    """Compute cumulative sums in place, continuing from ``carry`` and resetting at the start of each group."""
    if not is_group_start[0]:
        limbs[:, 0] += carry
    starts = np.union1d(0, np.flatnonzero(is_group_start))
    limbs[:, starts[1:]] -= np.add.reduceat(limbs, starts, axis=1)[:, :-1]
    return limbs.cumsum(axis=1, out=limbs)


def _compute_rounded_results(
    accumulators: Sequence[AdditiveAccumulator],
    outputs: Mapping[str, tuple[AdditiveAccumulator, str]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.Array]:
    """Yield the current and previous values of ``outputs`` for each row. Rows must be in window order."""
    exact_sums = [total for acc in accumulators for total in acc.exact_sums]
    end_offsets = np.cumsum([len(total.bins) for total in exact_sums])
    carry = np.zeros(end_offsets[-1], np.int64)
    last_results = dict.fromkeys(outputs, pa.nulls(1, pa.float64()))
    for batch in filter(len, batches):
        has_numbers = accumulators[0].number in batch.schema.names
        limbs = (
            _compute_row_limbs(accumulators, batch)
            if has_numbers
            else np.zeros((end_offsets[-1], len(batch)), np.int64)
        )
        if _CARRY_IN in batch.schema.names:
            has_carry_in = pc.list_value_length(batch[_CARRY_IN]).to_numpy() > 0
            limbs[:, has_carry_in] += (
                pc.list_flatten(batch[_CARRY_IN])
                .to_numpy()
                .reshape(-1, end_offsets[-1])
                .T
            )
        limbs = _segmented_cumsum(
            limbs, batch["_opens"].to_numpy(zero_copy_only=False), carry
        )
        limbs_by_sum = {
            total.name: part
            for total, part in zip(exact_sums, np.split(limbs, end_offsets[:-1]))
        }
        results = {}
        for name, (acc, function) in outputs.items():
            current = acc.nearest(
                function,
                batch[f"{acc.name}_count"].fill_null(0).to_numpy(),
                limbs_by_sum,
            )
            results |= {
                name: current,
                f"previous_{name}": pa.concat_arrays(
                    [last_results[name], current[:-1]]
                ),
            }
            last_results[name] = current[-1:]
        carry = limbs[:, -1]
        yield pa.StructArray.from_arrays(list(results.values()), list(results))


def _mark_slice_starts(df: DataFrame, slices: SlicePlan) -> DataFrame:
    """Flag each slice's first seed or row in ``_opens``. Later windows over the slices need no shuffle or sort."""
    if ADDEND not in df.columns:
        return df.withColumn("_opens", F.row_number().over(slices.window) == 1)
    addends_first = so_far(slices.window.orderBy(*slices.order, F.desc(ADDEND)))
    return df.withColumn(
        "_opens",
        F.row_number().over(addends_first) - F.count(ADDEND).over(addends_first) == 1,
    )


class RunningSums(Scan):
    """A scan over ``Partials`` with exact sums that outputs their ``rounded`` results instead of limbs.

    Accepts rows from ``Partials.of`` or the much narrower ``Partials.weighed``. The latter are
    split into parts only after the shuffle, so each value is shuffled once however many aggregates read it.
    The state columns are the same as those of ``partials``.
    """

    def __init__(self, partials: Partials):
        self._partials = partials
        self.columns = partials.columns
        self._tallies = [acc for acc in partials.tallies if acc.exact]
        self._limbs = [
            column
            for acc in self._tallies
            for total in acc.exact_sums
            for column in total.columns
        ]
        self._numbers = [
            column for acc in self._tallies for column in (acc.number, acc.weight)
        ]

    def narrow_parts(self, weighted_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Like ``Partials.of``, but return each summed value and its weight instead of limbs."""
        with_numbers = weighted_df.withColumns(
            {acc.number: F.expr(acc.number_sql) for acc in self._tallies}
        )
        return self._partials.of(with_numbers, *passthrough_cols, *self._numbers).drop(
            *self._limbs
        )

    def accumulate(self, rows, window):
        return self._partials.accumulate(rows, window)

    def summarise(self, rows, groups, order):
        if self._is_unsplit(rows):
            rows = self._with_limbs(self._split(self._seeds_apart(rows), *groups))
        return self._partials.summarise(rows, groups, order)

    def along(self, seeded, slices):
        if self._is_unsplit(seeded):
            marked = _mark_slice_starts(self._seeds_apart(seeded), slices)
            seeded = self._split(marked, *slices.groups, *slices.order, "_opens")
        accumulators = self._tallies
        outputs = self._partials.rounded
        non_limb_scan = self._partials.without(self._limbs)
        count_cols = [f"{acc.name}_count" for acc in accumulators]
        scanned = non_limb_scan.with_previous(self._listed(seeded), slices.window)
        if self._has_numbers(scanned):
            # Recover each weight from the change in its running count, so the windows don't have to carry it.
            deltas = [
                F.expr(f"{count_col} - coalesce(previous_{count_col}, 0)")
                for count_col in count_cols
            ]
            scanned = scanned.withColumns(
                {acc.weight: delta for acc, delta in zip(accumulators, deltas)}
            )
        else:
            scanned = scanned.withColumn(
                "_opens", F.isnull(f"previous_{count_cols[0]}")
            )
        if _CARRY_IN in scanned.columns:
            # Avoid null arrays: Spark sizes the Arrow batch after every row, rescanning all nulls since the last non-null array.
            scanned = scanned.withColumn(_CARRY_IN, F.coalesce(_CARRY_IN, F.array()))
        input_cols = [
            name
            for name in ("_opens", *count_cols, *self._numbers, _CARRY_IN)
            if name in scanned.columns
        ]

        @F.arrow_udf(
            f"struct<{', '.join(f'{name}: double, previous_{name}: double' for name in outputs)}>"
        )
        def rounded_results_udf(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            yield from _compute_rounded_results(
                accumulators,
                outputs,
                (pa.record_batch(list(columns), input_cols) for columns in batches),
            )

        # Each result depends on the preceding rows, so mark the UDF nondeterministic to prevent filter pushdown.
        with_results = scanned.withColumn(
            "_rounded", rounded_results_udf.asNondeterministic()(*input_cols)
        )
        data_rows = with_results.filter(F.isnotnull(slices.order[0]))
        return data_rows.select("*", "_rounded.*").drop("_rounded", "_opens", _CARRY_IN)

    @property
    def stored_columns(self):
        return self._partials.stored_columns

    def packed(self, states):
        return self._partials.packed(states)

    def unpacked(self, stored):
        return self._partials.unpacked(stored)

    def _is_unsplit(self, df: DataFrame) -> bool:
        return self._tallies[0].weight in df.columns

    def _seeds_apart(self, df: DataFrame) -> DataFrame:
        """Pack any state columns into a single struct column, which is null for non-seed rows."""
        count_col = f"{self._tallies[0].name}_count"
        if count_col not in df.columns:
            return df
        return df.withColumn(
            _SEED, F.when(F.isnotnull(count_col), F.struct(*self.columns))
        ).drop(*self.columns)

    def _split(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Apply ``narrow_parts`` to weighted rows, and unpack any seed states into the same columns."""
        if _SEED not in df.columns:
            return self.narrow_parts(df, *passthrough_cols)
        row_exprs = {
            name: "NULL" if name in self._limbs else name for name in self.columns
        }
        merged_cols = {
            name: F.expr(f"if({_SEED} IS NULL, {expr}, {_SEED}.{name})")
            for name, expr in row_exprs.items()
        }
        return (
            self.narrow_parts(df, *passthrough_cols, _SEED)
            .withColumns(merged_cols)
            .drop(_SEED)
        )

    def _has_numbers(self, df: DataFrame) -> bool:
        return self._numbers[0] in df.columns

    def _listed(self, df: DataFrame) -> DataFrame:
        """Pack any limb columns into a single array column, which is null for rows without limbs."""
        if self._limbs[0] not in df.columns:
            return df
        limbs_sql = ", ".join(f"coalesce({limb}, 0L)" for limb in self._limbs)
        carry_in = F.expr(f"if({self._limbs[0]} IS NULL, NULL, array({limbs_sql}))")
        return df.withColumn(_CARRY_IN, carry_in).drop(*self._limbs)

    def _with_limbs(self, df: DataFrame) -> DataFrame:
        """Populate all limb columns, from the row's carry-in if present and otherwise from its values."""
        packed_df, limb_exprs = self._listed(df), {}
        for acc in self._tallies:
            limb_exprs |= {
                name: f"{acc.weight} * ({part})"
                for name, part in acc.parts().items()
                if name in self._limbs
            }
        if _CARRY_IN in packed_df.columns:
            limb_exprs = {
                name: f"coalesce(get({_CARRY_IN}, {i}), {limb_exprs[name]})"
                for i, name in enumerate(self._limbs)
            }
        split_exprs = [
            f"{limb} AS {name}"
            for acc in self._tallies
            for name, limb in acc.exact.parts(acc.number).items()
        ]
        return packed_df.selectExpr("*", *split_exprs).withColumns(
            {name: F.expr(expr) for name, expr in limb_exprs.items()}
        )
