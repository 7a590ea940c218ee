"""Exact running medians and percentiles per key after every insert and delete, parallelized even within a key.

Percentiles do not support partial aggregation, but a slice of m changes can shift one by at most m ranks.
Each key's values are therefore range-partitioned into *bands*. A slice receives individual values only for
the bands near its percentiles, and just a count for the rest. No task needs all of a key's rows or values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rillwork.operators.extremes import rebatch_by_slice
from rillwork.operators.scans import Scanner, so_far, with_unbounded_frame
from rillwork.plans.joins import join_on, union_by_name
from rillwork.plans.slices import SLICE, SlicePlan
from rillwork.plans.statements import Call

# A change is a value with a signed count: positive for inserts, negative for deletes.
VALUE = "_value"
COPIES = "_copies"
QUANTILES = "_quantiles"

# A monotonically non-decreasing integer encoding of a double. At most a few thousand doubles share a code.
_CODE = f"if({VALUE} = 0, 0L, if({VALUE} < 0, -1, 1) * bigint((least(log2(abs({VALUE})), 1025) + 1100) * {2**50}))"


@dataclass(frozen=True)
class Distribution:
    """A statement's percentile ``calls`` that have the same input values and therefore share value counts."""

    name: str
    value_sql: str
    calls: Mapping[str, Call]

    @property
    def fractions(self) -> list[float]:
        return sorted(
            {fraction for call in self.calls.values() for fraction in call.fractions}
        )

    def results(self, quantiles: Column) -> dict[str, Column]:
        """Extract each call's result from ``quantiles``, an array with one element per entry in ``fractions``."""
        results = {}
        for name, call in self.calls.items():
            call_quantiles = [
                quantiles[self.fractions.index(fraction)] for fraction in call.fractions
            ]
            is_array = isinstance(call.result_type, ArrayType)
            results[name] = F.when(
                quantiles.isNotNull(),
                F.array(*call_quantiles) if is_array else call_quantiles[0],
            )
        return results


def percentile_input_sql(call: Call) -> str:
    """Return SQL for a row's percentile input, or null if the row is filtered out. Normalizes -0.0 to 0.0."""
    return f"if({call.condition or 'true'}, double({call.arguments[0]}) + 0D, NULL)"


def build_distributions(calls: Mapping[str, Call]) -> list[Distribution]:
    calls_by_input: dict[str, dict[str, Call]] = {}
    for name, call in calls.items():
        if call.fractions:
            calls_by_input.setdefault(percentile_input_sql(call), {})[name] = call
    return [
        Distribution(f"{min(group)}_ranked", value_sql, group)
        for value_sql, group in calls_by_input.items()
    ]


def _codes_at(
    codes: np.ndarray, copies: np.ndarray, bounds: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the code at each of ``ranks`` within the corresponding row ``bounds``, weighting rows by ``copies``.

    All queries traverse a wavelet matrix together (Claude, Navarro and Ordóñez, 2015), one bit of the codes at a time.
    """
    (start, end), result = bounds, np.zeros_like(ranks)
    low_counts, low_copies = np.zeros((2, len(codes) + 1), np.int64)
    for bit in reversed(range(int(codes.max()).bit_length())):
        is_low = (codes >> bit) & 1 == 0
        np.cumsum(is_low, out=low_counts[1:])
        np.cumsum(copies * is_low, out=low_copies[1:])
        count_below = low_copies.take(end) - low_copies.take(start)
        is_high = ranks >= count_below
        result = 2 * result + is_high
        ranks = ranks - count_below * is_high
        # Map each bound to the next level: positions among the low rows first, then among the high rows.
        next_pos = np.concatenate(
            [low_counts, low_counts[-1] + np.arange(len(low_counts)) - low_counts]
        )
        offset = is_high * len(low_counts)
        start = next_pos.take(start + offset)
        end = next_pos.take(end + offset)
        order = np.concatenate([np.flatnonzero(is_low), np.flatnonzero(~is_low)])
        codes = codes.take(order)
        copies = copies.take(order)
    return result


def _compute_range_quantiles(
    values: np.ndarray,
    copies: np.ndarray,
    bounds: np.ndarray,
    fractions: Sequence[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value count and a row of quantiles for each range in ``bounds``, in one wavelet matrix traversal."""
    counts = np.diff(np.append(0, np.cumsum(copies))[bounds], axis=0)[0]
    position = (counts[:, None] - 1) * np.array(fractions, np.float64)
    if not len(values):
        return counts, position
    lower = np.floor(position)
    upper = np.ceil(position)
    (distinct, codes), interpolated_idx = np.unique(
        values, return_inverse=True
    ), np.nonzero(lower != upper)
    range_idx = np.concatenate(
        [np.repeat(np.arange(len(counts)), len(fractions)), interpolated_idx[0]]
    )
    ranks = np.concatenate([lower.ravel(), upper[interpolated_idx]]).astype(np.int64)
    rank_values = distinct.take(
        _codes_at(codes, copies, bounds.take(range_idx, axis=1), ranks), mode="clip"
    )
    low = rank_values[: position.size].reshape(position.shape)
    high = low.copy()
    high[interpolated_idx] = rank_values[position.size :]
    with np.errstate(invalid="ignore", over="ignore"):
        return counts, np.where(
            low == high, low, (upper - position) * low + (position - lower) * high
        )


def _find_query_rows(rows: pa.Table, order: Sequence[str]) -> np.ndarray:
    """Return the indices of rows that have ``_asks`` set and are the last with their sort key in their slice."""
    is_last = rows["_place"].to_numpy()[1:] == 1
    for name in order:
        is_last |= np.diff(rows[name].fill_null(0).to_numpy()) != 0
    return np.flatnonzero(
        np.append(is_last, True) & rows["_asks"].fill_null(False).to_numpy()
    )


def _append_quantiles(
    fractions: Sequence[float], order: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_slice(batches):
        copies = rows[COPIES].to_numpy()
        query_idx = _find_query_rows(rows, order)
        # Rows with a zero count do not affect ranks, and queries with no change between them share a result.
        is_change = copies != 0
        bounds = np.stack(
            [query_idx + 1 - rows["_place"].to_numpy()[query_idx], query_idx + 1]
        )
        bounds = np.append(0, np.cumsum(is_change))[bounds]
        is_new_range = np.diff(bounds, axis=1, prepend=-1).any(axis=0)
        changes = (rows[VALUE].to_numpy()[is_change], copies[is_change])
        result_idx = np.cumsum(is_new_range) - 1
        counts, quantiles = _compute_range_quantiles(
            *changes, bounds[:, is_new_range], fractions
        )
        offsets = pa.array(np.arange(len(query_idx) + 1) * len(fractions), pa.int32())
        quantile_lists = pa.ListArray.from_arrays(
            offsets,
            quantiles[result_idx].ravel(),
            mask=pa.array(counts[result_idx] == 0),
        )
        query_rows = rows.drop_columns([VALUE, COPIES, "_place", "_asks"]).take(
            query_idx
        )
        yield from query_rows.append_column(QUANTILES, quantile_lists).to_batches()


def _compute_seed_ranges(
    net_changes: DataFrame, slice_plan: SlicePlan, group_col: str
) -> DataFrame:
    """Accumulate per-slice net counts of each value or band into the initial counts for slices ``_first`` to ``_last``."""
    window = Window.partitionBy(*slice_plan.keys, group_col).orderBy(SLICE)
    range_cols = {
        "_first": F.col(SLICE) + 1,
        "_last": F.coalesce(F.lead(SLICE).over(window), slice_plan.last),
    }
    running_counts = net_changes.withColumns(
        {COPIES: F.sum(COPIES).over(so_far(window)), **range_cols}
    )
    return running_counts.filter(f"{COPIES} > 0").select(
        *slice_plan.keys, "_band", VALUE, COPIES, *range_cols
    )


def _explode_slice_ranges(seed_ranges: DataFrame) -> DataFrame:
    slice_ids = F.explode(F.sequence("_first", "_last"))
    return (
        seed_ranges.filter("_first <= _last")
        .withColumn(SLICE, slice_ids)
        .drop("_first", "_last")
    )


def build_slice_seed_inserts(
    changes: DataFrame,
    slice_plan: SlicePlan,
    fractions: Sequence[float],
    scanner: Scanner,
) -> DataFrame:
    """Build seed inserts that give each slice the same percentiles as replaying all earlier changes.

    Slice -1 holds the initial state. A band far from the percentiles is collapsed into one insert of any
    of its values. A slice's deletes then no longer match their inserts, which skews ranks within that band
    by up to the slice's size. A margin of twice that size absorbs the error.
    """
    keys = slice_plan.keys
    groups = slice_plan.groups
    total_copies = F.sum(COPIES).alias(COPIES)
    net_changes = changes.groupBy(*groups, VALUE).agg(
        total_copies, F.sum(F.abs(COPIES)).alias("_moved")
    )
    net_changes = scanner.settle(
        net_changes.withColumn("_code", F.expr(_CODE)).withColumnRenamed(SLICE, "_home")
    )
    net_changes = (
        SlicePlan.plan(net_changes, keys, ["_code"])
        .assign(net_changes)
        .withColumnRenamed(SLICE, "_band")
    )
    net_changes = net_changes.withColumnRenamed("_home", SLICE)

    per_band = net_changes.groupBy(*groups, "_band").agg(
        total_copies, F.sum("_moved").alias("_moved"), F.min(VALUE).alias(VALUE)
    )
    bands = union_by_name(
        _explode_slice_ranges(_compute_seed_ranges(per_band, slice_plan, "_band")),
        per_band.select(*groups, "_moved"),
    )
    band_window = Window.partitionBy(*groups).orderBy("_band")
    ranks = {
        "_through": F.sum(COPIES).over(so_far(band_window)),
        "_all": F.sum(COPIES).over(with_unbounded_frame(band_window)),
    }
    bands = bands.withColumns(
        ranks
        | {"_margin": 2 * F.sum("_moved").over(with_unbounded_frame(band_window)) + 3}
    )
    near_conditions = [
        f"{fraction!r}D * _all BETWEEN _through - {COPIES} - _margin AND _through + _margin"
        for fraction in fractions
    ]
    bands = scanner.settle(
        bands.filter("_band IS NOT NULL").withColumn(
            "_is_near", F.expr(" OR ".join(near_conditions))
        )
    )

    near_bands = bands.filter("_is_near").select(*groups, "_band")
    value_ranges = _compute_seed_ranges(net_changes, slice_plan, VALUE)
    if slice_plan.cuts:
        # Small enough to broadcast: one row per band of a split key, at most twice a plan's 65,536 slices.
        band_ranges = near_bands.filter(slice_plan.is_cut).groupBy(*keys, "_band")
        band_ranges = band_ranges.agg(
            F.min(SLICE).alias("_since"), F.max(SLICE).alias("_until")
        )
        clamped_bounds = {
            "_first": F.expr("greatest(_first, _since)"),
            "_last": F.expr("least(_last, coalesce(_until, 0))"),
        }
        value_ranges = join_on(
            value_ranges, F.broadcast(band_ranges), [*keys, "_band"], "left"
        ).withColumns(clamped_bounds)
    near_values = join_on(
        _explode_slice_ranges(value_ranges), near_bands, [*groups, "_band"], "semi"
    )
    return union_by_name(near_values, bands.filter("NOT _is_near")).select(
        *groups, VALUE, COPIES
    )


def compute_running_quantiles(
    changes: DataFrame,
    slice_plan: SlicePlan,
    fractions: Sequence[float],
    initial_state: DataFrame | None = None,
    scanner: Scanner = Scanner(),
    asks: str = "true",
) -> DataFrame:
    """Return the ``QUANTILES`` of the current values for each key and sort key where the predicate ``asks`` holds.

    ``changes`` has the key and order columns, ``VALUE`` and ``COPIES``; deletes must match earlier inserts.
    Changes with the same sort key produce one result after all are applied, which is null if there are no
    values. ``initial_state`` has the same columns except the order columns, and represents all earlier
    changes. As in Spark's ``percentile``, nulls are ignored, NaN is the greatest value, and positions
    between two values are interpolated.
    """
    if not fractions or not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"expected fractions from 0 to 1, not {fractions}")
    change_cols = [
        f"coalesce(double({VALUE}), 0D) + 0D AS {VALUE}",
        f"if({VALUE} IS NULL, 0L, {COPIES}) AS {COPIES}",
    ]
    change_cols = list(map(F.expr, change_cols))
    key_order_cols = [*slice_plan.keys, *slice_plan.order]
    sliced = slice_plan.assign(
        changes.select(*key_order_cols, *change_cols, F.expr(asks).alias("_asks"))
    )
    if initial_state is not None:
        initial_slice = initial_state.select(
            *slice_plan.keys, *change_cols, F.lit(-1).alias(SLICE)
        )
        sliced = union_by_name(
            sliced,
            build_slice_seed_inserts(
                union_by_name(sliced, initial_slice), slice_plan, fractions, scanner
            ),
        )
    elif slice_plan.cuts:
        sliced = union_by_name(
            sliced,
            build_slice_seed_inserts(
                sliced.filter(slice_plan.is_cut), slice_plan, fractions, scanner
            ),
        )

    # The window operator emits rows in window order, so no second sort is needed.
    numbered = sliced.select(
        *key_order_cols,
        VALUE,
        COPIES,
        F.row_number().over(slice_plan.window).alias("_place"),
        "_asks",
    )
    schema = sliced.select(
        *key_order_cols, F.array(VALUE).alias(QUANTILES)
    ).schema.toNullable()
    return numbered.mapInArrow(
        partial(_append_quantiles, list(fractions), list(slice_plan.order)), schema
    )


def compute_quantiles_over_time(
    rows: DataFrame,
    slice_plan: SlicePlan,
    preceding: int | None,
    fractions: Sequence[float],
    initial_state: DataFrame | None = None,
    scanner: Scanner = Scanner(),
) -> DataFrame:
    """Return each row's keys, id and ``QUANTILES`` over its key's last ``preceding`` time units (unbounded if None).

    The order columns must be the time and a unique id. Each row becomes an insert at its time, a query after
    all inserts at that time, and a delete when it leaves the frame, so cost is independent of frame length.
    """
    (time_col, row_id), event_specs = slice_plan.order, [
        (0, f"bigint({COPIES})"),
        (1, "0L"),
    ]
    if preceding is not None:
        event_specs.append((2 * preceding + 2, f"-bigint({COPIES})"))
    events = [
        F.struct(
            (2 * F.col(time_col) + offset).alias("_moment"), F.expr(delta).alias(COPIES)
        )
        for offset, delta in event_specs
    ]
    events = rows.select(*slice_plan.keys, row_id, VALUE, F.inline(F.array(*events)))
    event_plan = SlicePlan.plan(events, slice_plan.keys, ["_moment", row_id])
    return compute_running_quantiles(
        events, event_plan, fractions, initial_state, scanner, asks="_moment % 2 != 0"
    ).drop("_moment")
