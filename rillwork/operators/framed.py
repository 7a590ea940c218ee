"""Evaluate SQL statements with event-time OVER window aggregates, safe for hot keys.

* Bounded ROWS frames: every slice gets copies of the preceding rows, and Spark computes any aggregate.
* UNBOUNDED PRECEDING frames: partial aggregates accumulate per key, each slice seeded from the earlier ones.
* Time-based RANGE frames: partial aggregates are combined into panes (``operators.panes``).
* Percentiles over either of the last two are updated as rows enter and leave the frame (``operators.quantiles``).
  Any other non-mergeable aggregate is evaluated on a RANGE frame's raw rows, partitioned into time blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.operators import frames, panes, quantiles
from rillwork.operators.grouped import ORDER
from rillwork.operators.partials import Partials, can_merge
from rillwork.operators.quantiles import COPIES, QUANTILES, VALUE
from rillwork.operators.scans import Scanner, TotalsScan
from rillwork.plans.joins import union_by_name
from rillwork.plans.slices import SlicePlan
from rillwork.plans.statements import (
    Call,
    Kind,
    Statement,
    UnsupportedStatement,
    columns_of,
)

# Event time in microseconds.
TIME = "_time"

_ORDER_COLUMNS = (TIME, ORDER)

Calls = Mapping[str, Call]


class FrameState(Scanner):
    """Window frame state carried over from earlier rows. A batch table has no earlier rows, so it has no state."""

    def per_key(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        update_state: Callable[[DataFrame | None], DataFrame],
    ) -> DataFrame | None:
        """Return the stored state for the keys in ``rows``, and replace it with ``update_state(state)``."""
        return None

    def totals(
        self, partials_df: DataFrame, keys: Sequence[str], totals_scan: TotalsScan
    ) -> DataFrame | None:
        """Return the previous totals for the keys in ``partials_df``, and add its rows to the stored totals."""

        def update_totals(previous_state: DataFrame | None) -> DataFrame:
            return totals_scan.packed(
                totals_scan.summarise(
                    union_by_name(partials_df, totals_scan.unpacked(previous_state)),
                    keys,
                    (),
                )
            )

        return totals_scan.unpacked(self.per_key(partials_df, keys, update_totals))

    def recent(self, rows: DataFrame, preceding: int) -> DataFrame | None:
        """Return the stored rows within ``preceding`` of the next event time, and add ``rows`` to the state."""
        return None


def _select_required_columns(
    rows: DataFrame, slices: SlicePlan, calls: Calls
) -> DataFrame:
    return rows.select(
        *dict.fromkeys([*slices.keys, *_ORDER_COLUMNS, *columns_of(calls.values())])
    )


def _aggregate_rows_frame(
    rows: DataFrame,
    slices: SlicePlan,
    calls: Calls,
    memory: FrameState,
    preceding: int,
    ending: int,
) -> DataFrame:
    def update_history(previous_rows: DataFrame | None) -> DataFrame:
        return frames.get_latest_rows(
            union_by_name(_select_required_columns(rows, slices, calls), previous_rows),
            slices.keys,
            _ORDER_COLUMNS,
            preceding,
        )

    history = memory.per_key(rows, slices.keys, update_history) if preceding else None
    agg_exprs = {name: call.whole for name, call in calls.items()}
    return frames.aggregate_over_rows(
        rows, slices, preceding, agg_exprs, history, ending
    )


def _aggregate_range_frame(
    rows: DataFrame, slices: SlicePlan, calls: Calls, memory: FrameState, preceding: int
) -> DataFrame:
    history = memory.recent(_select_required_columns(rows, slices, calls), preceding)
    agg_exprs = {name: call.whole for name, call in calls.items()}
    return frames.aggregate_over_time(
        rows, slices.keys, TIME, preceding, agg_exprs, history
    )


def _aggregate_pane_frame(
    rows: DataFrame, slices: SlicePlan, calls: Calls, memory: FrameState, preceding: int
) -> DataFrame:
    partials = Partials(calls, rows.schema, _ORDER_COLUMNS, partial(memory.bins, rows))
    partials_df = partials.of(rows, *rows.columns)
    history = memory.recent(
        partials.packed(partials.summarise(partials_df, [*slices.keys, TIME], ())),
        preceding,
    )
    windowed_df = panes.aggregate_over_panes(
        partials_df,
        slices,
        preceding,
        partials,
        partials.unpacked(history),
        memory.keep,
    )
    return windowed_df.withColumns(partials.results()).drop(*partials.columns)


def _aggregate_cumulative_frame(
    rows: DataFrame, slices: SlicePlan, calls: Calls, memory: FrameState
) -> DataFrame:
    partials = Partials(calls, rows.schema, _ORDER_COLUMNS, partial(memory.bins, rows))
    partials_df = partials.of(rows, *rows.columns)
    windowed_df = frames.cumulative(
        partials_df, slices, partials, memory.totals(partials_df, slices.keys, partials)
    )
    # A window that is also ordered by arrival has no peer rows.
    calls_with_peers = [
        name
        for name, call in calls.items()
        if not call.frame.by_rows and len(call.frame.order) == 1
    ]
    range_results = {
        name: result
        for name, result in partials.results("range_").items()
        if name in calls_with_peers
    }
    return windowed_df.withColumns(partials.results("rows_") | range_results).select(
        *rows.columns, *calls
    )


def _aggregate_quantile_frame(
    rows: DataFrame,
    slices: SlicePlan,
    calls: Calls,
    memory: FrameState,
    value: str,
    preceding: int | None,
    by_rows: bool,
) -> DataFrame:
    keys, (distribution,), live_values = (
        slices.keys,
        quantiles.build_distributions(calls),
        None,
    )
    changes = rows.selectExpr(
        *keys, *_ORDER_COLUMNS, f"{value} AS {VALUE}", f"1L AS {COPIES}"
    )
    non_null_changes = changes.filter(F.isnotnull(VALUE))
    if preceding is None:
        live_values = memory.live_values(
            non_null_changes.drop(*_ORDER_COLUMNS), keys, VALUE, COPIES
        )
    else:
        value_counts = non_null_changes.groupBy(*keys, TIME, VALUE).agg(
            F.min(ORDER).alias(ORDER), F.sum(COPIES).alias(COPIES)
        )
        changes = union_by_name(changes, memory.recent(value_counts, preceding))
    if by_rows:
        quantiles_df = quantiles.compute_running_quantiles(
            changes, slices, distribution.fractions, live_values, memory
        )
    else:
        quantiles_df = quantiles.compute_quantiles_over_time(
            changes, slices, preceding, distribution.fractions, live_values, memory
        )
    joined_df = rows.join(quantiles_df.select(ORDER, QUANTILES), ORDER)
    return joined_df.withColumns(distribution.results(F.col(QUANTILES))).select(
        *rows.columns, *calls
    )


class FramedRows:
    """A statement whose windows are ordered by an event-time column, optionally followed by ``arrival``.

    ``time_units`` maps each allowed event-time column to its unit in microseconds. Ties in event time are
    broken by arrival order. Frames may differ in partitioning, type and length.
    """

    def __init__(
        self, statement: Statement, time_units: Mapping[str, int], arrival: str
    ):
        if statement.kind is not Kind.FRAMES or statement.multiplies_rows:
            raise UnsupportedStatement(
                f"expected {Kind.FRAMES.value}, on rows that no join has multiplied"
            )
        self._statement, self._alike = statement, {}
        for name, call in statement.calls.items():
            frame = call.frame
            if (
                not frame.order
                or frame.order[0] not in time_units
                or frame.order[1:] not in ((), (arrival,))
            ):
                raise UnsupportedStatement(
                    f"a window must be ordered by the event time, and at most by {arrival}"
                )
            if call.function in ("Lag", "Lead") and call.skips_nulls:
                raise UnsupportedStatement(
                    "use last(value) IGNORE NULLS in place of lag"
                )
            # When also ordered by arrival, a row has no peers, so RANGE is equivalent to ROWS.
            by_rows = frame.by_rows or len(frame.order) > 1
            if by_rows and frame.preceding is not None:
                strategy = (_aggregate_rows_frame, frame.preceding, frame.ending)
            elif call.fractions and not frame.ending:
                preceding_micros = (
                    frame.preceding and frame.preceding * time_units[frame.order[0]]
                )
                strategy = (
                    _aggregate_quantile_frame,
                    quantiles.percentile_input_sql(call),
                    preceding_micros,
                    by_rows,
                )
            elif frame.ending or (frame.preceding is None and not can_merge(call)):
                raise UnsupportedStatement(
                    f"{call.function} needs a bounded frame here, of ROWS or up to CURRENT ROW"
                )
            elif frame.preceding is None:
                strategy = (_aggregate_cumulative_frame,)
            else:
                preceding_micros = frame.preceding * time_units[frame.order[0]]
                strategy = (
                    (
                        _aggregate_pane_frame
                        if can_merge(call)
                        else _aggregate_range_frame
                    ),
                    preceding_micros,
                )
            self._alike.setdefault((frame.keys, *strategy), {})[name] = call

    def inputs(self, rows: DataFrame) -> DataFrame:
        """Select the window inputs from ``rows``, which must have the table's columns, ``ORDER`` and ``TIME``."""
        return self._statement.inputs(rows, *_ORDER_COLUMNS)

    def of(
        self,
        inputs: DataFrame,
        memory: FrameState = FrameState(),
        row_count: int | None = None,
    ) -> DataFrame:
        """Evaluate the statement on its ``inputs``."""
        row_count = inputs.count() if row_count is None else row_count
        slice_plans = {
            keys: SlicePlan.plan(inputs, keys, _ORDER_COLUMNS, row_count)
            for keys in {keys for keys, *_ in self._alike}
        }
        rows = inputs
        for index, ((keys, aggregate_frame, *frame_args), calls) in enumerate(
            self._alike.items()
        ):
            rows = memory.settle(rows) if index else rows
            rows = aggregate_frame(
                rows,
                slice_plans[keys],
                calls,
                memory.within(f"frame{index}"),
                *frame_args,
            )
        return self._statement.result(rows)
