"""Per-row watermarks, so that lateness doesn't depend on how the stream was batched.

A row's watermark is the maximum event time of all rows that arrived before it, across all keys, minus
the allowed delay. The first row has no watermark and is never late. A unique integer column defines the
arrival order. Event time defaults to ``epoch_s``; with another integer column, delays and sizes use its unit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted
from rillwork.functions.times import (
    TEN_MINUTES,
    TEN_SECONDS,
    window_end_s,
    window_end_sql,
)
from rillwork.operators.scans import TotalsScan, running, so_far
from rillwork.plans.joins import union_by_name
from rillwork.plans.lineage import materialize
from rillwork.plans.slices import SlicePlan

WATERMARK = "watermark_s"

# The default covers about three weeks of distinct seconds, roughly 50 MB as a broadcast table.
MAX_BROADCAST_TIMES_SETTING = "spark.rillwork.maxBroadcastTimes"
_DEFAULT_MAX_BROADCAST_TIMES = 2_000_000


def with_watermark(
    rows: DataFrame,
    arrival: str,
    delay_s: int,
    latest_s: int | None = None,
    time: str = "epoch_s",
) -> DataFrame:
    """Add ``watermark_s`` to every row. ``latest_s`` is the maximum event time seen before these rows."""
    if delay_s < 0:
        raise ValueError(f"the delay can't be negative: {delay_s}")
    slices = SlicePlan.plan(rows, [], [arrival])
    running_max_df = running(
        rows.withColumn("latest", F.col(time)), slices, TotalsScan(latest=F.max)
    )
    watermark = F.greatest("previous_latest", F.lit(latest_s).cast("bigint")) - delay_s
    return running_max_df.select(*rows.columns, watermark.alias(WATERMARK))


def _is_late_sql(extra_delay_s: int, time: str = "epoch_s") -> str:
    return f"coalesce({time} < {WATERMARK} - {extra_delay_s:d}, false)"


def _misses_window_sql(size_s: int, extra_delay_s: int, time: str = "epoch_s") -> str:
    return f"coalesce({window_end_sql(time, size_s)} <= {WATERMARK} - {extra_delay_s:d}, false)"


def is_late(time: str = "epoch_s") -> Column:
    return F.expr(_is_late_sql(0, time))


def misses_window(size_s: int, time: str = "epoch_s") -> Column:
    """Return whether the row arrived after its tumbling window closed."""
    return F.expr(_misses_window_sql(size_s, 0, time))


def count_distinct_times(time: str = "epoch_s") -> Column:
    """Return the approximate distinct count of event times, which ``LatenessSplit`` uses to pick a strategy."""
    return F.approx_count_distinct(time)


class LatenessSplit:
    """Split rows into ``on_time`` and ``late``, avoiding a full sort by arrival order where possible.

    A row is late if and only if an earlier arrival's event time exceeds its own by more than the delay.
    It is therefore enough to know when the watermark first passed each second, and when each window
    closed. If there are few enough distinct seconds, those lookup tables are broadcast and only the
    late rows are sorted to compute their watermarks. Otherwise all rows are sorted.
    ``materialize_fn`` persists intermediate results that are read more than once.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival: str,
        delay_s: int,
        latest_s: int | None = None,
        times: int | None = None,
        materialize_fn: Callable[[DataFrame], DataFrame] = lambda rows: materialize(
            rows, "arrivals"
        ),
        time: str = "epoch_s",
    ):
        if delay_s < 0:
            raise ValueError(f"the delay can't be negative: {delay_s}")
        self.rows = rows
        self.arrival = arrival
        self.delay_s = delay_s
        self.latest_s = latest_s
        self._keep = materialize_fn
        self.time = time
        times = (
            rows.agg(count_distinct_times(time)).collect()[0][0]
            if times is None
            else times
        )
        broadcast_limit = rows.sparkSession.conf.get(
            MAX_BROADCAST_TIMES_SETTING, str(_DEFAULT_MAX_BROADCAST_TIMES)
        )
        self._has_few_times = times <= int(broadcast_limit)

    @cached_property
    def on_time(self) -> DataFrame:
        if self._has_few_times:
            return self._looked_up.filter(f"NOT {self._is_overtaken_sql}").select(
                *self.rows.columns
            )
        return self._all_marked.filter(~is_late(self.time)).drop(WATERMARK)

    @cached_property
    def late(self) -> DataFrame:
        """The late rows, with their ``watermark_s``."""
        if not self._has_few_times:
            return self._all_marked.filter(is_late(self.time))
        # Only the first arrival for each second can advance the watermark, and only if it is on time.
        first_arrivals_df = self._seconds.withColumnRenamed("_first", self.arrival)
        advancing_df = first_arrivals_df.filter(f"NOT {self._is_overtaken_sql}")
        late_df = self._looked_up.filter(self._is_overtaken_sql)
        subset_df = self._keep(
            union_by_name(late_df, advancing_df).select(*self.rows.columns)
        )
        return with_watermark(
            subset_df, self.arrival, self.delay_s, self.latest_s, self.time
        ).filter(is_late(self.time))

    def in_open_windows(self, size_s: int) -> DataFrame:
        """Return the rows that arrived before their tumbling window closed."""
        if not self._has_few_times:
            return self._all_marked.filter(~misses_window(size_s, self.time)).drop(
                WATERMARK
            )
        windowed_df = self.rows.withColumn("_end", window_end_s(self.time, size_s))
        joined_df = windowed_df.join(F.broadcast(self._closings(size_s)), "_end")
        return joined_df.filter(
            f"NOT {self._is_passed_sql('_end', '_closed_at')}"
        ).select(*self.rows.columns)

    def _closings(self, size_s: int) -> DataFrame:
        """For each non-empty window, return the first arrival that advanced the watermark to its ``_end``."""
        windows_df = self._seconds.select(
            window_end_s(self.time, size_s).alias("_end"),
            F.lit(True).alias("_has_rows"),
        )
        watermarks_df = self._seconds.withColumn(
            WATERMARK, F.col(self.time) - self.delay_s
        )
        closed_ends_df = watermarks_df.select(
            (window_end_s(WATERMARK, size_s) - size_s).alias("_end"), "_first"
        )
        window_ends_df = (
            union_by_name(windows_df, closed_ends_df)
            .groupBy("_end")
            .agg(F.min("_first").alias("_first"), F.max("_has_rows").alias("_has_rows"))
        )
        closed_at = F.min("_first").over(so_far(Window.orderBy(F.desc("_end"))))
        return (
            window_ends_df.withColumn("_closed_at", closed_at)
            .filter("_has_rows")
            .select("_end", "_closed_at")
        )

    @cached_property
    def _all_marked(self) -> DataFrame:
        return self._keep(
            with_watermark(
                self.rows, self.arrival, self.delay_s, self.latest_s, self.time
            )
        )

    @cached_property
    def _seconds(self) -> DataFrame:
        first_arrivals_df = self.rows.groupBy(self.time).agg(
            F.min(self.arrival).alias("_first")
        )
        beyond_delay = Window.orderBy(F.desc(self.time)).rangeBetween(
            Window.unboundedPreceding, -self.delay_s - 1
        )
        return self._keep(
            first_arrivals_df.withColumn(
                "_overtaken_at", F.min("_first").over(beyond_delay)
            )
        )

    @cached_property
    def _looked_up(self) -> DataFrame:
        return self.rows.join(F.broadcast(self._seconds.drop("_first")), self.time)

    @property
    def _is_overtaken_sql(self) -> str:
        return self._is_passed_sql(f"{self.time} + 1", "_overtaken_at")

    def _is_passed_sql(self, end_sql: str, reached_at_col: str) -> str:
        """Build a predicate for whether these rows or prior ones had advanced the watermark to ``end_sql`` on arrival."""
        already_passed_sql = (
            "false"
            if self.latest_s is None
            else f"{end_sql} <= {self.latest_s - self.delay_s:d}"
        )
        return f"(coalesce({quoted(self.arrival)} > {reached_at_col}, false) OR {already_passed_sql})"


def with_missed_windows(late_df: DataFrame) -> DataFrame:
    return late_df.withColumns(
        {
            "missed_10s": misses_window(TEN_SECONDS),
            "missed_10m": misses_window(TEN_MINUTES),
        }
    )


def count_dropped_by_delay(
    rows: DataFrame, arrival: str, delays_s: Sequence[int]
) -> DataFrame:
    """Return one row per delay with counts of the rows it would drop.

    A row dropped under any delay is also late under the smallest, so one pass over those late rows is enough.
    """
    row_count, times = rows.agg(F.count("*"), count_distinct_times()).collect()[0]
    min_delay_s = min(delays_s)
    count_exprs = [
        f"""struct({delay_s:d} AS delay_s, {row_count}L AS readings,
            count_if({_is_late_sql(delay_s - min_delay_s)}) AS late_rows,
            count_if({_misses_window_sql(TEN_SECONDS, delay_s - min_delay_s)}) AS missed_10s,
            count_if({_misses_window_sql(TEN_MINUTES, delay_s - min_delay_s)}) AS missed_10m)"""
        for delay_s in delays_s
    ]
    late_df = LatenessSplit(
        rows.select(arrival, "epoch_s"), arrival, min_delay_s, times=times
    ).late
    return late_df.selectExpr(f"array({', '.join(count_exprs)}) AS losses").select(
        F.inline("losses")
    )
