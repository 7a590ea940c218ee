"""Epoch-aligned tumbling windows, identified by their exclusive end time. Empty windows are omitted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.functions.times import event_time, window_end_s


def aggregate_tumbling_windows(
    df: DataFrame, keys: Sequence[str], time_col: str, duration: str, *measures: Column
) -> DataFrame:
    """Aggregate a table or stream by key and time window, with a ``duration`` such as ``"10 minutes"``."""
    windowed = df.groupBy(*keys, F.window(time_col, duration)).agg(*measures)
    return windowed.select(
        *keys,
        F.col("window.end").alias("window_end"),
        *windowed.columns[len(keys) + 1 :],
    )


def with_window_end(df: DataFrame, epoch_s: str, size_s: int) -> DataFrame:
    return df.withColumn("window_end", event_time(window_end_s(epoch_s, size_s)))


def compute_peak_rates(
    df: DataFrame, keys: Sequence[str], epoch_s: str, slot_s: int, window_s: int
) -> DataFrame:
    """Roll up per-slot counts into windows with ``cnt``, ``active_slots`` and the peak slot (earliest on ties)."""
    if window_s % slot_s:
        raise ValueError(
            f"a window of {window_s} seconds is not made of whole slots of {slot_s}"
        )
    slot_start = window_end_s(epoch_s, slot_s) - slot_s
    slot_counts = df.groupBy(*keys, slot_start.alias("_start")).agg(
        F.count("*").alias("_rows")
    )
    peak_sort_key = F.col("_rows") * window_s - F.pmod("_start", F.lit(window_s))
    return (
        with_window_end(slot_counts, "_start", window_s)
        .groupBy(*keys, "window_end")
        .agg(
            F.sum("_rows").alias("cnt"),
            F.count("*").cast("int").alias("active_slots"),
            F.max("_rows").alias("peak_cnt"),
            event_time(F.max_by("_start", peak_sort_key) + slot_s).alias("peak_end"),
        )
    )


def find_time_gaps(
    df: DataFrame, keys: Sequence[str], epoch_s: str, threshold_s: int
) -> DataFrame:
    """Find each key's gaps longer than ``threshold_s``, including the trailing gap up to the latest time in ``df``.

    No such gap fits inside a window the size of the threshold, so each window is first reduced to its first
    and last timestamps. The rows remaining per key are then bounded by the time span, regardless of input size.
    """
    spans = df.groupBy(*keys, window_end_s(epoch_s, threshold_s + 1)).agg(
        F.min(epoch_s).alias("_first"), F.max(epoch_s).alias("_last")
    )
    gaps = spans.withColumn(
        "_next", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_first"))
    )
    gap_s = F.coalesce("_next", df.agg(F.max(epoch_s)).scalar()) - F.col("_last")
    gap_bounds = [
        event_time("_last").alias("last_heard"),
        event_time("_next").alias("next_heard"),
    ]
    return gaps.select(*keys, *gap_bounds, gap_s.alias("silent_s")).filter(
        F.col("silent_s") > threshold_s
    )
