"""Changelog replay: resulting table state, validity intervals and consistency checks.

The table starts empty and may contain duplicate rows. An insert (``is_add``) adds a copy of its row. A
delete removes one, or is an *orphan* and ignored if no copy is live at that point. In ``slices``,
the keys are all the columns that make up a row; null equals null and NaN equals NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.operators.scans import Scanner, LevelScan, scan_final, running, sums
from rillwork.plans.joins import join_on
from rillwork.plans.search import array_sql
from rillwork.plans.slices import SlicePlan


def _sign() -> Column:
    return F.when(F.col("is_add"), 1).otherwise(-1).cast("bigint")


def _with_counter_steps(df: DataFrame, delta: Column) -> DataFrame:
    return df.withColumns({"level": delta, "low": delta})


def _live(prefix: str = "") -> Column:
    return F.coalesce(
        F.col(f"{prefix}level") - F.least(F.col(f"{prefix}low"), F.lit(0)), F.lit(0)
    )


def filter_inserts(changes: DataFrame) -> DataFrame:
    """Return all inserts, including those that are later deleted."""
    return changes.filter(F.col("is_add"))


def live_copies(
    changes: DataFrame, slices: SlicePlan, start: DataFrame | None = None
) -> DataFrame:
    """Count the remaining ``copies`` of each changed row, possibly 0. ``start`` holds the initial ``copies``."""
    seeds = (
        None
        if start is None
        else _with_counter_steps(start, F.col("copies")).drop("copies")
    )
    return scan_final(
        _with_counter_steps(changes, _sign()), slices, LevelScan(), seeds
    ).select(*slices.keys, _live().alias("copies"))


def with_effects(changes: DataFrame, slices: SlicePlan) -> DataFrame:
    """Add ``effect``, which is 1 for an insert, -1 for a matched delete and 0 for an orphan delete.

    ``copy`` numbers a row's inserts from 1. A matched delete gets the number of the oldest live copy.
    """
    deltas = _with_counter_steps(changes, _sign()).withColumn(
        "inserted", F.col("is_add").cast("bigint")
    )
    copy_number = F.when(F.col("is_add"), F.col("inserted")).otherwise(
        F.col("inserted") - _live()
    )
    effect = _live() - _live("previous_")
    return running(deltas, slices, LevelScan("inserted")).select(
        *changes.columns, effect.alias("effect"), copy_number.alias("copy")
    )


def build_validity_intervals(changes: DataFrame, slices: SlicePlan) -> DataFrame:
    """Return one row per insert: ``from_seq``, the row's columns, and the matching delete's ``to_seq``, if any."""
    (order,) = slices.order
    insert_seq = F.when(F.col("is_add"), F.col(order))
    delete_seq = F.when(~F.col("is_add"), F.col(order))
    by_copy = (
        with_effects(changes, slices)
        .filter("effect != 0")
        .groupBy(*slices.keys, "copy")
    )
    intervals = by_copy.agg(
        F.max(insert_seq).alias("from_seq"), F.max(delete_seq).alias("to_seq")
    )
    return intervals.select("from_seq", *slices.keys, "to_seq")


def snapshot_as_of(intervals: DataFrame, seq: int) -> DataFrame:
    """Return the rows that were live immediately after change ``seq``."""
    is_live = (F.col("from_seq") <= seq) & (
        F.col("to_seq").isNull() | (F.col("to_seq") > seq)
    )
    return intervals.filter(is_live).drop("from_seq", "to_seq")


def snapshots_as_of(intervals: DataFrame, seqs: Sequence[int]) -> DataFrame:
    """Return the intervals live immediately after each distinct sequence number (``as_of_seq``), in one pass."""
    seqs_sql = array_sql(sorted(set(seqs)), "bigint")
    live_seqs_sql = f"filter({seqs_sql}, point -> from_seq <= point AND (to_seq IS NULL OR to_seq > point))"
    return intervals.selectExpr(f"explode({live_seqs_sql}) AS as_of_seq", "*")


def check_changelog_consistency(effects: DataFrame, slices: SlicePlan) -> DataFrame:
    """Check, per key of ``slices``, whether the output of ``with_effects`` is valid for a table with unique keys.

    A key is valid if it has no orphan deletes and never had more than one live row.
    """
    counts = effects.groupBy(*slices.keys).agg(
        F.count_if("is_add").alias("inserts"),
        F.count_if(~F.col("is_add")).alias("deletes"),
        F.count_if(F.col("effect") == 0).alias("orphan_deletes"),
    )
    # LevelScan tracks the minimum running sum, so negate the effects to find the peak live row count.
    negated = _with_counter_steps(
        effects.select(*slices.keys, *slices.order, "effect"), -F.col("effect")
    )
    peaks = scan_final(negated, slices, LevelScan()).select(
        *slices.keys, (-F.least("low", F.lit(0))).alias("max_live")
    )
    return join_on(counts, peaks, slices.keys).withColumn(
        "is_sound", F.expr("orphan_deletes = 0 AND max_live <= 1")
    )


def net_rows(
    changes: DataFrame, slices: SlicePlan, scanner: Scanner = Scanner()
) -> DataFrame:
    """Add ``net_rows``: the running count of inserts minus deletes per key, including orphan deletes."""
    totals = scanner.running(
        changes.withColumn("net_rows", _sign()), slices, sums("net_rows")
    )
    return totals.select(*changes.columns, "net_rows")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` for each key. ``order`` must be unique within a key."""
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order, *value_cols)).alias("_last"))
        .select(*keys, "_last.*")
    )
