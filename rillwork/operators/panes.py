"""Sliding time frames over partial aggregates, at a constant cost per row regardless of frame length or density.

Time is split into blocks of the frame's length, so each frame is a suffix of one block plus a prefix of
the next (van Herk, 1992; Gil and Werman, 1993). Both are running aggregates that need no subtraction, so
min and max work as well as sums. A hot key's rows with the same time are first pre-aggregated into a *pane*.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted
from rillwork.functions.times import window_end_sql
from rillwork.operators.scans import TotalsScan
from rillwork.plans.joins import join_on, union_by_name
from rillwork.plans.slices import SLICE, SlicePlan


def _compute_frame_totals(
    partials: DataFrame,
    keys: Sequence[str],
    time_col: str,
    preceding: int,
    totals: TotalsScan,
    is_hot: bool,
) -> DataFrame:
    """Return the keys, ``_asker`` and frame totals of every row with a non-null ``_asker``.

    Each row is emitted twice: in its own block at its own time, and in the next block at the last time
    whose frame includes it.
    """
    block_sql = window_end_sql(quoted(time_col), preceding + 1)
    prefix = totals.renamed("_prefix")
    suffix = totals.renamed("_suffix")
    exploded = partials.selectExpr(
        "*", "explode(array(true, false)) AS _is_home"
    ).selectExpr(
        *map(quoted, keys),
        "if(_is_home, _asker, NULL) AS _asker",
        f"{block_sql} + if(_is_home, 0, {preceding + 1:d}) AS _block",
        f"{quoted(time_col)} + if(_is_home, 0, {preceding:d}) AS _place",
        *[
            f"if(_is_home, {name}, NULL) AS {alias}"
            for name, alias in zip(totals.columns, prefix.columns)
        ],
        *[
            f"if(_is_home, NULL, {name}) AS {alias}"
            for name, alias in zip(totals.columns, suffix.columns)
        ],
    )
    # With fine-grained timestamps, even a single block can have too many panes for one task.
    plan = (
        SlicePlan.plan(exploded, [*keys, "_block"], ["_place"])
        if is_hot
        else SlicePlan((*keys, "_block"), ("_place",))
    )
    scanned = plan.assign(exploded)
    if plan.cuts:
        seeds = TotalsScan(**prefix.combiners, **suffix.combiners).summarise(
            scanned, plan.groups, ()
        )
        for scan, direction in ((prefix, F.asc), (suffix, F.desc)):
            slice_window = Window.partitionBy(*plan.keys).orderBy(direction(SLICE))
            seeds = scan.over(
                seeds, slice_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        scanned = union_by_name(scanned, seeds)
    for scan, direction in ((prefix, F.asc_nulls_first), (suffix, F.desc_nulls_first)):
        time_window = Window.partitionBy(*plan.groups).orderBy(direction("_place"))
        scanned = scan.over(
            scanned, time_window.rangeBetween(Window.unboundedPreceding, 0)
        )
    column_triples = zip(totals.columns, prefix.columns, suffix.columns)
    return scanned.filter("_asker IS NOT NULL").select(
        *keys, "_asker", *[totals.of_two(*names) for names in column_triples]
    )


def aggregate_over_panes(
    partials: DataFrame,
    slice_plan: SlicePlan,
    preceding: int,
    totals: TotalsScan,
    history: DataFrame | None = None,
    persist: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Replace each row's partial aggregates with its key's ``totals`` over the last ``preceding`` time units.

    Both frame bounds are inclusive, and the first order column is the time. ``history`` holds the totals
    of all earlier rows by key and time. A pane's result is replicated to each slice of a hot key that it
    spans, so task size does not depend on how many rows share a time.
    """
    keys = slice_plan.keys
    time_col = slice_plan.order[0]
    other_cols = [
        quoted(name)
        for name in partials.columns
        if name not in (*keys, *totals.columns)
    ]
    cold = (
        union_by_name(partials.withColumn("_asker", F.struct(*other_cols)), history)
        .filter(~slice_plan.is_cut)
        .repartition(*keys)
    )
    cold = _compute_frame_totals(
        cold, keys, time_col, preceding, totals, is_hot=False
    ).select(*keys, "_asker.*", *totals.columns)
    if not slice_plan.cuts:
        return cold

    hot = slice_plan.assign(partials.filter(slice_plan.is_cut))
    pane_info = F.expr(
        f"struct({quoted(time_col)}, sequence(min({SLICE}), max({SLICE})) AS slices) AS _asker"
    )
    panes = persist(hot.groupBy(*keys, time_col).agg(pane_info, *totals.aggregates()))
    panes = union_by_name(
        panes, None if history is None else history.filter(slice_plan.is_cut)
    )
    results = _compute_frame_totals(
        panes, keys, time_col, preceding, totals, is_hot=True
    )
    results = results.select(
        *keys,
        f"_asker.{quoted(time_col)}",
        F.explode("_asker.slices").alias(SLICE),
        *totals.columns,
    )
    return union_by_name(
        cold,
        join_on(
            hot.drop(*totals.columns), results, [*slice_plan.groups, time_col]
        ).drop(SLICE),
    )
