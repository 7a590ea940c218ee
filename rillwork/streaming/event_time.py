"""Event-time streaming aggregations: tumbling window counts and OVER frames, each emitted exactly once.

Lateness is evaluated per row (see ``operators.watermarks``), so results don't depend on batch boundaries.
Rows and windows are buffered in state tables until the watermark passes them. The watermark is global,
so an idle key's results are emitted as soon as any other key advances it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.times import event_time, window_end_s
from rillwork.operators import frames
from rillwork.operators.framed import FrameState
from rillwork.operators.scans import FiniteSum, TotalsScan, sums
from rillwork.operators.watermarks import LatenessSplit, count_distinct_times
from rillwork.plans.joins import union_by_name
from rillwork.plans.slices import SlicePlan
from rillwork.sinks.tables import Table
from rillwork.streaming.keyed import CarriedScanner, load_prior_state
from rillwork.streaming.runner import MicroBatch, StreamJob

_MIN_WATERMARK = -(2**62)
_MAX_WATERMARK = 2**62
_COUNT_AGGREGATE = sums("cnt")

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Progress:
    """A micro-batch's input rows and the resulting watermark, in the same unit as the ``time`` column.

    ``name`` namespaces the state. Each name supports several tumbling window sizes, but only one kind of frame.
    """

    batch: MicroBatch
    arrival: str
    watermark: int
    arrivals: LatenessSplit | None = None
    time: str = "epoch_s"
    name: str = ""

    @classmethod
    def advance(
        cls,
        batch: MicroBatch,
        rows: DataFrame,
        arrival_col: str,
        delay_s: int,
        check_order: bool = True,
    ) -> Progress:
        """Advance the watermark with ``rows``, which must have an ``epoch_s`` column and be ordered by ``arrival_col``."""
        metrics = batch.measure(
            rows, arrival_col if check_order else None, **cls.measures("epoch_s")
        )
        return cls.measured(batch, rows, arrival_col, delay_s, metrics, "epoch_s")

    @staticmethod
    def measures(time_col: str) -> dict[str, Column]:
        return {"latest": F.max(time_col), "times": count_distinct_times(time_col)}

    @classmethod
    def measured(
        cls,
        batch: MicroBatch,
        rows: DataFrame,
        arrival_col: str,
        delay: int,
        metrics: dict,
        time_col: str,
    ) -> Progress:
        """Advance the watermark using ``metrics``, the precomputed results of ``measures`` for ``rows``."""
        prior_max_time = batch.marks.get("latest_s")
        max_time = max(
            (ts for ts in (prior_max_time, metrics["latest"]) if ts is not None),
            default=None,
        )
        batch.marks["latest_s"] = max_time
        arrivals = LatenessSplit(
            rows,
            arrival_col,
            delay,
            prior_max_time,
            metrics["times"],
            batch.keep,
            time_col,
        )
        return cls(
            batch,
            arrival_col,
            _MIN_WATERMARK if max_time is None else max_time - delay,
            arrivals,
            time_col,
        )

    @classmethod
    def end(
        cls,
        batch: MicroBatch,
        arrival_col: str,
        final_arrivals: LatenessSplit | None = None,
        time_col: str = "epoch_s",
    ) -> Progress:
        """Create the end-of-input batch, which flushes all buffered rows and windows after any ``final_arrivals``."""
        return cls(batch, arrival_col, _MAX_WATERMARK, final_arrivals, time_col)

    def state(self, kind: str) -> Table:
        return self.batch.job.state(f"{self.name}-{kind}".lstrip("-"))

    def remember(
        self,
        state_table: Table,
        rows: DataFrame,
        condition: str,
        pack_fn: Transform = _identity,
    ) -> DataFrame:
        """Save the rows matching ``condition`` as state for the next batch, if any. Return all ``rows``, computed only once."""
        if self.watermark < _MAX_WATERMARK:
            self.batch.replace(
                state_table, pack_fn(self.batch.keep(rows).filter(condition))
            )
        return rows

    def closed_windows(
        self,
        keys: Sequence[str],
        size_s: int,
        agg_inputs: Mapping[str, Column] | None = None,
        aggregate: TotalsScan = _COUNT_AGGREGATE,
    ) -> DataFrame:
        """Return ``(keys, window_end, aggregates...)`` for the tumbling windows that close in this batch.

        ``agg_inputs`` gives each row's contribution to the columns of ``aggregate``; the default is a row
        count, ``cnt``. Only open windows are kept in state.
        """
        state_table = self.state(f"windows-{size_s}")
        windows_df = aggregate.unpacked(self.batch.stored(state_table))
        if self.arrivals:
            input_exprs = {
                "end_s": window_end_s("epoch_s", size_s),
                **(agg_inputs or {"cnt": F.expr("1L")}),
            }
            partials_df = (
                self.arrivals.in_open_windows(size_s)
                .withColumns(input_exprs)
                .select(*keys, *input_exprs)
            )
            windows_df = aggregate.summarise(
                union_by_name(partials_df, windows_df), [*keys, "end_s"], ()
            )
        is_open = f"end_s > {self.watermark}"
        closed_df = self.remember(
            state_table, windows_df, is_open, aggregate.packed
        ).filter(f"NOT {is_open}")
        return closed_df.select(
            *keys, event_time("end_s").alias("window_end"), *aggregate.columns
        )

    def moving_mean_by_rows(
        self, keys: Sequence[str], value: str, preceding: int
    ) -> DataFrame:
        """Return the released rows with ``cnt`` and ``mean`` over a ROWS frame. State holds each key's last ``preceding`` rows."""
        released_df, slices = self._released_in_slices(keys)
        state_table = self.batch.job.keyed_state("last-rows", keys)
        history_df = load_prior_state(self.batch, state_table, released_df)
        if self.arrivals and preceding:
            self.batch.upsert(
                state_table,
                frames.get_latest_rows(
                    union_by_name(released_df, history_df),
                    keys,
                    slices.order,
                    preceding,
                ),
            )
        return frames.aggregate_over_rows(
            released_df, slices, preceding, frames.count_and_mean(value), history_df
        )

    def moving_mean_by_time(
        self, keys: Sequence[str], value: str, preceding_s: int
    ) -> DataFrame:
        """Return the released rows with ``cnt`` and ``mean`` over a RANGE frame.

        State holds only the partial aggregates that can still fall within a future frame.
        """
        released_df, slices = self._released_in_slices(keys)
        frame_state = StatefulFrames(self, "recent-tallies")
        sum_scan = FiniteSum(released_df, value, frame_state)
        history_df = frame_state.recent(
            sum_scan.packed(
                sum_scan.summarise(sum_scan.of(released_df), [*keys, self.time], ())
            ),
            preceding_s,
        )
        return frames.moving_mean_by_time(
            released_df, slices, sum_scan, preceding_s, sum_scan.unpacked(history_df)
        )

    def cumulative_mean(self, keys: Sequence[str], value: str) -> DataFrame:
        """Return the released rows with their cumulative count and mean. State holds one partial aggregate per key."""
        released_df, slices = self._released_in_slices(keys)
        frame_state = StatefulFrames(self, "tallies")
        sum_scan = FiniteSum(released_df, value, frame_state)
        return frames.cumulative_mean(
            released_df,
            slices,
            sum_scan,
            frame_state.totals(sum_scan.of(released_df), keys, sum_scan),
        )

    def released(self, transform: Transform = _identity) -> DataFrame:
        """Return the on-time rows strictly before the watermark, and buffer the rest.

        No later on-time row can precede or tie with them. ``transform`` is applied to new rows before buffering.
        """
        state_table = self.state("waiting")
        pending_df = union_by_name(
            transform(self.arrivals.on_time) if self.arrivals else None,
            self.batch.stored(state_table),
        )
        return self.remember(
            state_table, pending_df, f"{self.time} >= {self.watermark}"
        ).filter(f"{self.time} < {self.watermark}")

    def _released_in_slices(self, keys: Sequence[str]) -> tuple[DataFrame, SlicePlan]:
        released_df = self.released()
        return released_df, SlicePlan.plan(released_df, keys, [self.time, self.arrival])


class StatefulFrames(CarriedScanner, FrameState):
    """Persists the state that lets window frames span micro-batches."""

    def __init__(self, event_batch: Progress, name: str):
        super().__init__(event_batch.batch, name)
        self._progress = event_batch
        self._goes_on = event_batch.watermark < _MAX_WATERMARK

    def per_key(self, rows, keys, update_fn):
        state_table = self.batch.job.keyed_state(self.name, keys)
        prior_state_df = load_prior_state(self.batch, state_table, rows)
        if self._goes_on:
            self.batch.upsert(state_table, update_fn(prior_state_df))
        return prior_state_df

    def recent(self, rows, preceding):
        state_table = self.batch.job.state(self.name)
        event_batch = self._progress
        prior_state_df = self.batch.stored(state_table)
        if self._goes_on:
            self.batch.replace(
                state_table,
                union_by_name(rows, prior_state_df).filter(
                    f"{event_batch.time} >= {event_batch.watermark - preceding}"
                ),
            )
        return prior_state_df


def run_in_event_time(
    job: StreamJob,
    stream_df: DataFrame,
    arrival_col: str,
    delay_s: int,
    process_batch: Callable[[Progress], None],
    end_of_input: bool,
) -> None:
    """Call ``process_batch`` for each micro-batch and, if ``end_of_input`` is set, once more to flush buffered state."""
    job.run(
        stream_df,
        lambda batch, rows: process_batch(
            Progress.advance(batch, rows, arrival_col, delay_s)
        ),
        closing=(
            (lambda batch: process_batch(Progress.end(batch, arrival_col)))
            if end_of_input
            else None
        ),
    )
