"""Per-key state for operators that emit results row by row.

Spark's built-in stateful operators send all of a key's rows in a micro-batch to one task. Here each key's
state is stored as a table row instead and joined to the batch as its initial value. The batch then runs
through the same skew-resistant operator as a static table would, and only the affected keys are written back.
"""

from __future__ import annotations

import copy
import hashlib
from collections.abc import Callable, Sequence
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.exact import extend_bins
from rillwork.operators import folds
from rillwork.operators.changelog import to_changelog
from rillwork.operators.folds import Aggregate
from rillwork.operators.runs import IS_GROUP_END, PREVIOUS_RESULTS, RESULTS, STATE
from rillwork.operators.scans import (
    LatestValueScan,
    Scan,
    Scanner,
    scan_running_and_final,
)
from rillwork.plans.joins import join_on, union_by_name
from rillwork.plans.slices import SlicePlan
from rillwork.sinks.tables import KeyedTable
from rillwork.streaming.runner import MicroBatch

_MAX_STATE_NAME_LENGTH = 100


def load_prior_state(
    batch: MicroBatch, state_table: KeyedTable, df: DataFrame
) -> DataFrame | None:
    """Load and cache the state of the keys in ``df`` as it was before this batch."""
    prior_state_df = batch.look_up(state_table, df)
    return None if prior_state_df is None else batch.keep(prior_state_df)


class CarriedScanner(Scanner):
    """Runs scans over one micro-batch, resuming from the state of earlier batches.

    A scan's state table is named after its columns, so two scans with the same columns in one job
    need scanners with different ``name`` values.
    """

    def __init__(self, batch: MicroBatch, name: str = "scan"):
        self.batch = batch
        self.name = name

    def running(
        self, df: DataFrame, slices: SlicePlan, scan: Scan, one_per_key: bool = False
    ) -> DataFrame:
        state_name = "-".join([self.name, *scan.stored_columns])
        if len(state_name) > _MAX_STATE_NAME_LENGTH:
            state_name = (
                f"{self.name}-{hashlib.sha256(state_name.encode()).hexdigest()[:16]}"
            )
        state_table = self.batch.job.keyed_state(state_name, slices.keys)
        prior_state_df = scan.unpacked(load_prior_state(self.batch, state_table, df))
        running_df, final_state_df = scan_running_and_final(
            df, slices, scan, prior_state_df, self.keep
        )
        if one_per_key and prior_state_df is None:
            final_state_df = df.select(*slices.keys, *scan.columns)
        self.batch.upsert(state_table, scan.packed(final_state_df))
        return running_df

    def keep(self, df: DataFrame) -> DataFrame:
        return self.batch.keep(df)

    def settle(self, df: DataFrame) -> DataFrame:
        return self.batch.settle(df)

    def expect(self, row_count: int) -> None:
        self.batch.resize_tasks(row_count)

    def within(self, name: str) -> Self:
        scoped_scanner = copy.copy(self)
        scoped_scanner.name = f"{self.name}-{name}"
        return scoped_scanner

    def _widen(self, name: str, observed_bins: Sequence[int]) -> list[int]:
        bins_key = f"bins of {self.name}-{name}"
        self.batch.marks[bins_key] = extend_bins(
            self.batch.marks.get(bins_key, []), observed_bins
        )
        return self.batch.marks[bins_key]

    def live_values(
        self, changes_df: DataFrame, keys: Sequence[str], value: str, count_col: str
    ) -> DataFrame | None:
        state_table = self.batch.job.keyed_state(f"{self.name}-live", [*keys, value])
        stored_df = self.batch.stored(state_table)
        live_df = (
            None
            if stored_df is None
            else self.settle(
                join_on(stored_df, changes_df.select(*keys).distinct(), keys, "semi")
            )
        )
        grouped = union_by_name(
            changes_df.withColumn("_is_new", F.lit(True)), live_df
        ).groupBy(*keys, value)
        updated_counts_df = grouped.agg(
            F.sum(count_col).alias(count_col), F.max("_is_new").alias("_is_new")
        ).filter("_is_new")
        self.batch.upsert(
            state_table,
            updated_counts_df.drop("_is_new").withColumn(
                "_gone", F.col(count_col) == 0
            ),
            removed="_gone",
        )
        return live_df


def running_reduce(
    batch: MicroBatch,
    df: DataFrame,
    slices: SlicePlan,
    value: str,
    reduce_fn: Callable[[Any, Any], Any],
) -> DataFrame:
    """Return every intermediate result of a user-defined reduce, resuming from each key's last result."""
    state_table = batch.job.keyed_state("reduced", slices.keys)
    running_df = batch.keep(
        folds.running_reduce(
            df,
            slices,
            value,
            reduce_fn,
            load_prior_state(batch, state_table, df),
            batch.keep,
        )
    )
    batch.upsert(
        state_table,
        LatestValueScan(value).summarise(running_df, slices.keys, slices.order),
    )
    return running_df


def upsert_aggregate(
    batch: MicroBatch,
    target_table: KeyedTable,
    df: DataFrame,
    slices: SlicePlan,
    columns: Sequence[str],
    aggregate: Aggregate,
) -> None:
    """Upsert the results of a user-defined aggregate into ``target_table``, replacing all rows of each affected key."""
    state_table = batch.job.keyed_state("accumulators", slices.keys)
    final_state_df = batch.keep(
        folds.compute_final_states(
            df, slices, columns, aggregate, load_prior_state(batch, state_table, df)
        )
    )
    batch.upsert(state_table, final_state_df)
    results_df = (
        folds.with_results(final_state_df, aggregate)
        .drop(STATE)
        .withColumn("_row", F.explode_outer(RESULTS))
    )
    flattened_df = results_df.select(
        *slices.keys, "_row.*", F.col("_row").isNull().alias("_gone")
    )
    batch.upsert(target_table, flattened_df, removed="_gone")


def compute_aggregate_changelog(
    batch: MicroBatch,
    df: DataFrame,
    slices: SlicePlan,
    columns: Sequence[str],
    aggregate: Aggregate,
    emit_unchanged: bool = False,
    name: str = "aggregate",
) -> DataFrame:
    """Return the row-by-row changelog of a user-defined aggregate, resuming from the state of earlier batches.

    A single pass computes the running results, the previous results they replace, and the state to store.
    Each aggregate in a job needs a distinct ``name``.
    """
    state_table = batch.job.keyed_state(name, slices.keys)
    running_df = folds.compute_running_results(
        df,
        slices,
        columns,
        aggregate,
        load_prior_state(batch, state_table, df),
        paired=True,
    )
    if not emit_unchanged:
        running_df = running_df.filter(
            f"{IS_GROUP_END} OR {STATE} IS NOT NULL OR {RESULTS} IS DISTINCT FROM {PREVIOUS_RESULTS}"
        )
    running_df = batch.keep(running_df)
    # Write eagerly to populate the cache. Later writes run concurrently and would otherwise each recompute running_df.
    state_table.upsert(
        LatestValueScan(STATE).summarise(
            running_df.filter(F.isnotnull(STATE)), slices.keys, slices.order
        ),
        batch.number,
    )
    results_df = running_df.filter(F.isnotnull(RESULTS)).drop(STATE)
    return to_changelog(
        results_df, slices, F.col(RESULTS), emit_unchanged, CarriedScanner(batch, name)
    )


def update_running_counts(
    batch: MicroBatch, totals_table: KeyedTable, counts_df: DataFrame
) -> DataFrame:
    """Add this batch's per-key ``cnt`` to ``totals_table`` and return the totals that changed."""
    counts_df = batch.keep(counts_df)
    prior_totals_df = batch.look_up(totals_table, counts_df)
    if prior_totals_df is not None:
        counts_df = batch.keep(
            counts_df.unionByName(prior_totals_df)
            .groupBy(*totals_table.keys)
            .agg(F.sum("cnt").alias("cnt"))
        )
    batch.upsert(totals_table, counts_df)
    return counts_df
