"""Aggregates over window frames (OVER windows), safe for hot keys.

Rows are ordered by ``slices.order``. For time-based frames, its first column is the time.
Counts include every row; means use only finite values and are null when there are none.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rillwork.functions.numbers import finite_or_null
from rillwork.functions.sql import quoted
from rillwork.functions.times import window_end_sql
from rillwork.operators.ranking import top_k
from rillwork.operators.scans import (
    FiniteSum,
    TotalsScan,
    shift_to_next_slice,
    compute_slice_seeds,
    so_far,
)
from rillwork.plans.joins import join_on, union_by_name
from rillwork.plans.slices import SLICE, SlicePlan

# Flags rows that are included only to complete other rows' window frames.
IS_CONTEXT = "_context"

_FRAMES_PER_BLOCK = 16


def get_latest_rows(
    df: DataFrame, group_columns: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    return top_k(df, group_columns, [F.desc(name) for name in order], limit).drop(
        "rank"
    )


def add_context_rows(
    df: DataFrame, slices: SlicePlan, preceding: int, history: DataFrame | None = None
) -> DataFrame:
    """Assign slices and add context rows so that ``slices.window`` can look back ``preceding`` rows from any row.

    Every slice gets copies of the rows just before it, flagged with ``IS_CONTEXT``. ``history``,
    the rows that precede all of ``df``, is flagged the same way. Evaluate any window expressions that
    look back no further than ``preceding`` rows, then call ``drop_context_rows``.
    """
    history_context = (
        None if history is None else history.withColumn(IS_CONTEXT, F.lit(True))
    )
    sliced = slices.assign(
        union_by_name(df.withColumn(IS_CONTEXT, F.lit(False)), history_context)
    )
    if not slices.cuts or preceding == 0:
        return sliced

    payload_columns = [
        *slices.order,
        *[name for name in df.columns if name not in (*slices.keys, *slices.order)],
    ]
    tails = (
        get_latest_rows(
            sliced.filter(slices.is_cut), slices.groups, slices.order, preceding
        )
        .groupBy(*slices.groups)
        .agg(F.collect_list(F.struct(*payload_columns)).alias("_tail"))
    )
    # If a slice is shorter than the frame, the frame also extends into the tails of earlier slices.
    tails = tails.withColumn(
        "_through", F.sum(F.size("_tail")).over(so_far(slices.across))
    )
    lookback_window = (
        Window.partitionBy(*slices.keys)
        .orderBy("_through")
        .rangeBetween(1 - preceding, 0)
    )
    lookback_rows = F.flatten(F.collect_list("_tail").over(lookback_window))
    tails = tails.withColumn(
        "_tail", F.slice(F.sort_array(lookback_rows, asc=False), 1, preceding)
    )
    context_df = shift_to_next_slice(tails, slices).select(
        *slices.groups, F.inline("_tail"), F.lit(True).alias(IS_CONTEXT)
    )
    return union_by_name(sliced, context_df)


def drop_context_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(IS_CONTEXT)).drop(IS_CONTEXT, SLICE)


def aggregate_over_rows(
    df: DataFrame,
    slices: SlicePlan,
    preceding: int,
    agg_exprs: Mapping[str, Column | str],
    history: DataFrame | None = None,
    end_offset: int = 0,
) -> DataFrame:
    """Add ``agg_exprs`` (Columns or SQL) over the frame from ``preceding`` to ``end_offset`` rows before each row.

    The frame and each slice's context rows are both derived from ``preceding``, so they always agree.
    Spark rejects functions that require a different frame, such as ``rank``.
    """
    frame = slices.window.rowsBetween(-preceding, -end_offset)
    return drop_context_rows(
        add_context_rows(df, slices, preceding, history).withColumns(
            _apply_window(agg_exprs, frame)
        )
    )


def aggregate_over_time(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    preceding: int,
    agg_exprs: Mapping[str, Column | str],
    history: DataFrame | None = None,
) -> DataFrame:
    """Add ``agg_exprs`` over the key's rows from ``preceding`` time units earlier to the row's time, inclusive.

    Keys are partitioned into time blocks, and each block gets copies of the rows just before it. This
    supports any aggregate but reads every row of a frame, which ``moving_mean_by_time`` avoids.
    """
    history_context = (
        None if history is None else history.withColumn(IS_CONTEXT, F.lit(True))
    )
    own_block_sql, blocks_sql = _build_time_blocks_sql(time_column, preceding)
    exploded_df = union_by_name(
        df.withColumn(IS_CONTEXT, F.lit(False)), history_context
    ).selectExpr("*", f"explode({blocks_sql}) AS _block")
    frame = _build_range_window([*keys, "_block"], time_column, preceding)
    return drop_context_rows(
        exploded_df.withColumns(_apply_window(agg_exprs, frame))
        .filter(f"_block = {own_block_sql}")
        .drop("_block")
    )


def _apply_window(
    agg_exprs: Mapping[str, Column | str], frame: WindowSpec
) -> dict[str, Column]:
    return {
        name: (F.expr(expr) if isinstance(expr, str) else expr).over(frame)
        for name, expr in agg_exprs.items()
    }


def _build_time_blocks_sql(time_column: str, preceding: int) -> tuple[str, str]:
    """Return SQL for a row's own time block and for the array of blocks whose frames can include the row."""
    block_size = _FRAMES_PER_BLOCK * (preceding + 1)
    own_block_sql = window_end_sql(quoted(time_column), block_size)
    last_block_sql = window_end_sql(
        f"({quoted(time_column)} + {preceding:d})", block_size
    )
    return own_block_sql, f"array_distinct(array({own_block_sql}, {last_block_sql}))"


def count_and_mean(value: str) -> dict[str, Column]:
    return {"cnt": F.count("*"), "mean": F.avg(finite_or_null(value))}


def moving_mean_by_rows(
    df: DataFrame, slices: SlicePlan, value: str, preceding: int
) -> DataFrame:
    """Add ``cnt`` and ``mean`` over each row and up to ``preceding`` rows before it."""
    return aggregate_over_rows(df, slices, preceding, count_and_mean(value))


def cumulative_mean(
    df: DataFrame,
    slices: SlicePlan,
    value: str | FiniteSum,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative count and mean per key, in ROWS and RANGE variants that share one shuffle.

    ``rows_cnt`` and ``rows_mean`` end at the current row. ``range_cnt`` and ``range_mean`` also include
    later rows with the same time. ``value`` is a column name or its ``FiniteSum`` accumulator, in which
    case ``seeds`` holds the accumulator's totals over each key's earlier times.
    """
    accumulator = FiniteSum(df, value) if isinstance(value, str) else value
    windowed_df = cumulative(accumulator.of(df), slices, accumulator, seeds)
    result_columns = [
        "rows_cnt",
        accumulator.mean("rows_").alias("rows_mean"),
        "range_cnt",
        accumulator.mean("range_").alias("range_mean"),
    ]
    return windowed_df.select(*df.columns, *result_columns)


def cumulative(
    partials_df: DataFrame,
    slices: SlicePlan,
    totals_scan: TotalsScan,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add cumulative totals per key: ``rows_*`` up to the current row, and ``range_*`` up to its time, including peers."""
    time_column = slices.order[0]
    sliced = slices.assign(
        union_by_name(partials_df.withColumn(IS_CONTEXT, F.lit(False)), seeds)
    )
    combined_df = union_by_name(
        sliced,
        compute_slice_seeds(sliced, slices, totals_scan),
        _sum_peers_in_later_slices(sliced, slices, totals_scan),
    )

    # Totals from later slices have a time but no other order columns, and must sort after the rows with that time.
    rows_window = Window.partitionBy(*slices.groups).orderBy(
        time_column, F.col(IS_CONTEXT).asc_nulls_first(), *slices.order[1:]
    )
    range_window = (
        Window.partitionBy(*slices.groups)
        .orderBy(time_column)
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return drop_context_rows(
        totals_scan.over(
            totals_scan.over(combined_df, so_far(rows_window), "rows_"),
            range_window,
            "range_",
        )
    )


def _sum_peers_in_later_slices(
    sliced: DataFrame, slices: SlicePlan, totals_scan: TotalsScan
) -> DataFrame | None:
    """Where slice boundaries split rows with the same time, return for each slice the totals of its peers in later slices."""
    if not slices.cuts:
        return None
    time_column = slices.order[0]
    peer_totals = totals_scan.summarise(
        sliced.filter(slices.is_near_cut), [*slices.groups, time_column], ()
    )
    later_slices_window = (
        Window.partitionBy(*slices.keys, time_column)
        .orderBy(F.desc(SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return totals_scan.over(peer_totals, later_slices_window).withColumn(
        IS_CONTEXT, F.lit(True)
    )


def moving_mean_by_time(
    df: DataFrame,
    slices: SlicePlan,
    value: str | FiniteSum,
    preceding: int,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add ``cnt`` and ``mean`` over the key's rows from ``preceding`` time units earlier to the row's time.

    Both bounds are inclusive. ``value`` is a column name or its ``FiniteSum`` accumulator, in which case
    ``history`` holds the accumulator's totals per key and time for the rows that precede all of ``df``.
    """
    keys = slices.keys
    time_column = slices.order[0]
    accumulator = FiniteSum(df, value) if isinstance(value, str) else value
    history_context = (
        None if history is None else history.withColumn(IS_CONTEXT, F.lit(True))
    )
    partials_df = union_by_name(
        accumulator.of(df).withColumn(IS_CONTEXT, F.lit(False)), history_context
    )
    unsplit_results = accumulator.over(
        partials_df.filter(~slices.is_cut),
        _build_range_window(keys, time_column, preceding),
    ).filter(f"NOT {IS_CONTEXT}")
    split_results = (
        _aggregate_frames_by_block(
            partials_df.filter(slices.is_cut), slices, preceding, accumulator
        )
        if slices.cuts
        else None
    )
    return union_by_name(unsplit_results, split_results).select(
        *df.columns, "cnt", accumulator.mean().alias("mean")
    )


def _build_range_window(
    group_columns: Sequence[str], time_column: str, preceding: int
) -> WindowSpec:
    return (
        Window.partitionBy(*group_columns)
        .orderBy(time_column)
        .rangeBetween(-preceding, 0)
    )


def _aggregate_frames_by_block(
    partials_df: DataFrame, slices: SlicePlan, preceding: int, accumulator: TotalsScan
) -> DataFrame:
    """Aggregate the frames of hot keys, where a single frame may be too large for one task.

    Rows are pre-aggregated per key and time, so a frame's cost is independent of the key's density.
    Those totals are windowed in overlapping time blocks and joined back by slice and time.
    """
    keys, time_column = slices.keys, slices.order[0]
    sliced = slices.assign(partials_df)
    spanned_slices = F.expr(f"sequence(min({SLICE}), max({SLICE})) AS _slices")
    totals_by_time = sliced.groupBy(*keys, time_column).agg(
        *accumulator.aggregates(), spanned_slices
    )
    own_block_sql, blocks_sql = _build_time_blocks_sql(time_column, preceding)
    exploded_df = totals_by_time.selectExpr("*", f"explode({blocks_sql}) AS _block")
    windowed_df = accumulator.over(
        exploded_df, _build_range_window([*keys, "_block"], time_column, preceding)
    ).filter(f"_block = {own_block_sql}")
    frame_totals = windowed_df.select(
        *keys, time_column, *accumulator.columns, F.explode("_slices").alias(SLICE)
    )
    return join_on(
        sliced.filter(f"NOT {IS_CONTEXT}").drop(*accumulator.columns),
        frame_totals,
        [*slices.groups, time_column],
    )
