"""Reorder rows that are interleaved across files by buffering them for a configured lag.

Files are treated as arriving in order of their maximum order value. The *low watermark* is the maximum
over all earlier files, minus the lag. Rows below it are overdue; the rest are buffered until it reaches them.
Both conditions are evaluated per file, so results don't depend on how files are split into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted
from rillwork.operators.watermarks import WATERMARK, with_watermark
from rillwork.plans.joins import join_on, union_by_name
from rillwork.plans.slices import SLICE, SlicePlan
from rillwork.streaming.runner import MicroBatch

OVERDUE_TABLE = "overdue"

_MAX_ARRIVED_KEY = "highest_arrived"
_BUFFER_STATE_NAME = "reorder-buffer"


@dataclass(frozen=True)
class ReorderBuffer:
    """Reorders rows by the unique integer column ``order``. ``lag`` is in its units; ``file`` is the file ID column."""

    order: str
    lag: int
    file: str = "file_name"

    def __post_init__(self) -> None:
        if self.lag < 0:
            raise ValueError(f"the lag can't be negative: {self.lag}")

    def judged(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Add the ``overdue`` flag and advance the low watermark. The join is skipped if no rows are overdue."""
        order_col = F.col(quoted(self.order))
        file_aggs = [
            F.min(order_col).alias("_lowest"),
            F.max(order_col).alias("_highest"),
            F.count("*").alias("_rows"),
        ]
        files_df = batch.keep(df.groupBy(self.file).agg(*file_aggs))
        files_df = with_watermark(
            files_df, "_highest", 0, batch.marks.get(_MAX_ARRIVED_KEY), time="_highest"
        )
        files_df = batch.keep(
            files_df.withColumn("_low_mark", F.try_subtract(WATERMARK, F.lit(self.lag)))
        )
        has_overdue = F.col("_lowest") < F.col("_low_mark")
        max_order = F.max(F.greatest("_highest", WATERMARK))
        metrics = batch.measure(
            files_df,
            highest=max_order,
            lines=F.sum("_rows"),
            stragglers=F.count_if(has_overdue),
        )
        if metrics["rows"]:
            batch.marks[_MAX_ARRIVED_KEY] = metrics["highest"]
        if not metrics["stragglers"]:
            return df.withColumn(OVERDUE_TABLE, F.lit(False))
        slice_plan = SlicePlan.plan(df, [self.file], [self.order], metrics["lines"])
        watermarks_df = slice_plan.spread(
            files_df.filter(has_overdue).select(self.file, "_low_mark")
        )
        joined_df = join_on(
            slice_plan.assign(df), watermarks_df, slice_plan.groups, "left"
        )
        return joined_df.withColumn(
            OVERDUE_TABLE, (order_col < F.col("_low_mark")).eqNullSafe(True)
        ).drop("_low_mark", SLICE)

    def released(self, batch: MicroBatch, flagged_df: DataFrame) -> DataFrame:
        """Return rows at or below the low watermark and buffer the rest. Overdue rows go to ``OVERDUE_TABLE``."""
        batch.append(
            batch.job.table(OVERDUE_TABLE),
            flagged_df.filter(OVERDUE_TABLE).drop(OVERDUE_TABLE),
        )
        pending_df = union_by_name(
            flagged_df.filter(f"NOT {OVERDUE_TABLE}").drop(OVERDUE_TABLE),
            self.waiting(batch),
        )
        low_watermark = max(
            batch.marks.get(_MAX_ARRIVED_KEY, -(2**63)) - self.lag, -(2**63)
        )
        batch.replace(
            batch.job.state(_BUFFER_STATE_NAME),
            pending_df.filter(F.col(quoted(self.order)) > low_watermark),
        )
        return pending_df.filter(F.col(quoted(self.order)) <= low_watermark)

    def waiting(self, batch: MicroBatch) -> DataFrame | None:
        """Return the rows buffered by earlier batches. At the end of the input, these are the last rows to flush."""
        return batch.stored(batch.job.state(_BUFFER_STATE_NAME))
