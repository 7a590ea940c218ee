"""Running aggregates and their changelogs of deletes and inserts.

A changelog row is ``(order..., step, is_add, keys..., values...)``. The order columns identify the
input row that caused the change, and ``step`` numbers that row's changes from 1, deletes first.
Every delete exactly matches an earlier insert, so inserts minus deletes give the current result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import MIN_DOUBLE, is_finite, rankable_or_null
from rillwork.functions.sql import quoted
from rillwork.operators.runs import IS_GROUP_END, PREVIOUS_RESULTS
from rillwork.operators.scans import (
    FiniteSum,
    LatestValueScan,
    Scanner,
    TopTwoScan,
    TotalsScan,
)
from rillwork.plans.joins import union_by_name
from rillwork.plans.slices import SLICE, SlicePlan

# A value within this distance of the current mean is not reported as a change.
MEAN_TOLERANCE = 1e-9


def _changes(
    df: DataFrame, slices: SlicePlan, deleted_sql: str, inserted_sql: str
) -> DataFrame:
    """Explode the arrays of old and new result rows, both given as SQL expressions, into changelog rows."""
    order = map(quoted, slices.order)
    keys = map(quoted, slices.keys)
    arrays_df = df.selectExpr(
        "*", f"{deleted_sql} AS _deleted", f"{inserted_sql} AS _inserted"
    )
    exploded_df = arrays_df.selectExpr(
        "*",
        "size(_deleted) AS _deletes",
        "posexplode(concat(_deleted, _inserted)) AS (_place, _row)",
    )
    return exploded_df.selectExpr(
        *order, "_place + 1 AS step", "_place >= _deletes AS is_add", *keys, "_row.*"
    )


def _optional_row_sql(condition: str, *fields: str) -> str:
    return f"if({condition}, array(struct({', '.join(fields)})), array())"


def to_changelog(
    updates_df: DataFrame,
    slices: SlicePlan,
    results: Column,
    emit_unchanged: bool = False,
    scanner: Scanner = Scanner(),
) -> DataFrame:
    """Convert a sequence of result updates into a changelog.

    For each row of ``updates_df``, ``results`` is a non-null array of structs that replaces the key's
    previous result rows. Unchanged results emit nothing unless ``emit_unchanged`` is set.

    The input may already include ``PREVIOUS_RESULTS`` within each slice, with ``IS_GROUP_END`` set on at least
    the slice's last row. It is then neither shuffled nor materialized, so the caller should materialize it first.
    """
    if IS_GROUP_END in updates_df.columns:
        paired_df = updates_df.select(
            *slices.keys,
            *slices.order,
            results.alias("results"),
            PREVIOUS_RESULTS,
            IS_GROUP_END,
        )
    else:
        sliced_df = (
            updates_df if SLICE in updates_df.columns else slices.assign(updates_df)
        )
        window_cols = {
            PREVIOUS_RESULTS: F.lag("results").over(slices.window),
            IS_GROUP_END: F.lead(F.lit(False), 1, True).over(slices.window),
        }
        current_df = sliced_df.select(
            *slices.groups, *slices.order, results.alias("results")
        )
        paired_df = scanner.keep(current_df.withColumns(window_cols))
    # Only a slice's first row needs an external predecessor: the last row of an earlier slice, or the state.
    boundary_df = paired_df.withColumn("_opens", F.isnull("previous_results")).filter(
        f"_opens OR {IS_GROUP_END}"
    )
    first_rows_df = scanner.running(
        boundary_df.drop("previous_results", SLICE),
        slices.uncut,
        LatestValueScan("results"),
    ).filter("_opens")
    transitions_df = union_by_name(
        paired_df.filter("previous_results IS NOT NULL"), first_rows_df
    )
    if not emit_unchanged:
        transitions_df = transitions_df.filter(
            "results IS DISTINCT FROM previous_results"
        )
    return _changes(
        transitions_df, slices, "coalesce(previous_results, array())", "results"
    )


def running_sum(
    df: DataFrame, slices: SlicePlan, value: str, scanner: Scanner = Scanner()
) -> DataFrame:
    """Add ``total``, the cumulative sum of the key's finite values up to and including each row."""
    finite_sum = FiniteSum(df, value, scanner)
    return scanner.running(finite_sum.of(df), slices, finite_sum).select(
        *df.columns, finite_sum.total().alias("total")
    )


def max_changelog(
    df: DataFrame,
    slices: SlicePlan,
    value: str,
    name: str,
    scanner: Scanner = Scanner(),
) -> DataFrame:
    """Return the changelog of each key's maximum. Nulls, NaNs and values that don't exceed it emit nothing."""
    valid_df = df.filter(F.isnotnull(value) & ~F.isnan(value))
    values_df = valid_df.select(*slices.keys, *slices.order, F.col(value).alias("high"))
    scanned_df = scanner.running(values_df, slices, TotalsScan(high=F.max))
    old_sql, new_sql = (
        _optional_row_sql(f"{column} IS NOT NULL", f"{column} AS {quoted(name)}")
        for column in ("previous_high", "high")
    )
    return _changes(
        scanned_df.filter("high IS DISTINCT FROM previous_high"),
        slices,
        old_sql,
        new_sql,
    )


def mean_changelog(
    df: DataFrame,
    slices: SlicePlan,
    value: str,
    name: str,
    scanner: Scanner = Scanner(),
) -> DataFrame:
    """Return the changelog of each key's mean of finite values. A value equal to the mean is counted but emits nothing.

    Sums are exact at any magnitude, so the changelog is bit-identical regardless of slice boundaries.
    """
    values_df = df.filter(is_finite(value)).select(
        *slices.keys, *slices.order, F.col(value).alias("_value")
    )
    finite_sum = FiniteSum(values_df, "_value", scanner)
    scanned_df = scanner.running(finite_sum.of(values_df), slices, finite_sum)
    scaled_deviation_sql = finite_sum.exact.total_sql(
        lambda column: f"previous_cnt * {finite_sum.limbs[column]} - previous_{column}"
    )
    mean_changed = F.expr(
        f"previous_cnt IS NULL OR abs({scaled_deviation_sql}) > previous_cnt * {MEAN_TOLERANCE!r}D"
    )
    results = F.array(F.struct(finite_sum.mean().alias(name)))
    return to_changelog(
        scanned_df.filter(mean_changed),
        slices,
        results,
        emit_unchanged=True,
        scanner=scanner,
    )


def top_two_changelog(
    df: DataFrame,
    slices: SlicePlan,
    value: str,
    name: str,
    minimal: bool = False,
    scanner: Scanner = Scanner(),
) -> DataFrame:
    """Return the changelog of each key's top two values as ``(name, rank)`` rows. NaN is never ranked.

    By default, every input row deletes and reinserts both ranks even if they are unchanged, and unfilled
    ranks are padded with ``MIN_DOUBLE``. With ``minimal``, only filled ranks that changed are emitted.
    """
    first = (
        rankable_or_null(value)
        if minimal
        else F.coalesce(rankable_or_null(value), F.lit(MIN_DOUBLE))
    )
    values_df = df.select(
        *slices.keys,
        *slices.order,
        first.alias("first"),
        F.expr("double(NULL) AS second"),
    )

    def build_ranks_sql(prefix: str) -> str:
        rank_exprs = []
        for rank, column in enumerate(TopTwoScan.columns, start=1):
            is_changed = f"{prefix}{column} IS NOT NULL AND {column} IS DISTINCT FROM previous_{column}"
            value_sql = f"coalesce({prefix}{column}, {MIN_DOUBLE!r}) AS {quoted(name)}"
            rank_exprs.append(
                _optional_row_sql(
                    is_changed if minimal else f"{prefix}first IS NOT NULL",
                    value_sql,
                    f"{rank} AS rank",
                )
            )
        return f"concat({', '.join(rank_exprs)})"

    scanned_df = scanner.running(values_df, slices, TopTwoScan())
    if minimal:
        scanned_df = scanned_df.filter(
            "first IS DISTINCT FROM previous_first OR second IS DISTINCT FROM previous_second"
        )
    return _changes(
        scanned_df, slices, build_ranks_sql("previous_"), build_ranks_sql("")
    )
