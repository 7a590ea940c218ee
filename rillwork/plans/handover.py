"""Propagate state between the slices of a hot key, for functions whose states can't be merged.

Both strategies fold the sliced rows into one exit state per key and slice. When passed back with the
next slice's number, that row must act as a seed: the entry state from which the fold resumes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillwork.plans.joins import union_by_name
from rillwork.plans.lineage import materialize
from rillwork.plans.slices import SLICE, SlicePlan
from rillwork.session import new_scratch_path
from rillwork.sinks.tables import BATCH, Table, TableVersion

ExitStateFunction = Callable[[DataFrame], DataFrame]

_MOST_GUESSES = 2
# Spark pushes a rank filter below the shuffle for limits up to this many rows.
_TAIL_ROWS = 1000


def _exclude_last_slice(sliced: DataFrame, slices: SlicePlan) -> DataFrame:
    return sliced.filter(slices.is_cut & (F.col(SLICE) < slices.last))


def _to_entry_states(exits: DataFrame, slices: SlicePlan) -> DataFrame:
    return exits.withColumn(SLICE, F.col(SLICE) + 1).filter(F.col(SLICE) <= slices.last)


def fold_speculatively(
    hot: DataFrame,
    slices: SlicePlan,
    fold_fn: ExitStateFunction,
    last: ExitStateFunction,
    materialize_fn: ExitStateFunction,
) -> DataFrame | None:
    """Fold all slices in parallel from estimated entry states; return every step, or None if they don't converge.

    The initial estimate folds only the tail of the preceding slice. A key's first slice always has the
    correct entry state, so all steps are exact if each slice's ``last`` step matches the next slice's
    entry state. One pass is enough if the state depends only on the tail; otherwise that pass provides
    the next estimate.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy(*slices.groups).orderBy(*map(F.desc, slices.order))
    )
    tails_df = (
        _exclude_last_slice(hot, slices)
        .withColumn("_age", recency_rank)
        .filter(f"_age <= {_TAIL_ROWS}")
        .drop("_age")
    )
    entry_states_df = materialize_fn(_to_entry_states(last(fold_fn(tails_df)), slices))
    for _ in range(_MOST_GUESSES):
        steps_df = materialize_fn(fold_fn(union_by_name(hot, entry_states_df)))
        updated_states_df = materialize_fn(_to_entry_states(last(steps_df), slices))
        if updated_states_df.exceptAll(entry_states_df).isEmpty():
            return steps_df
        entry_states_df = updated_states_df
    return None


def in_turns(
    sliced: DataFrame, slices: SlicePlan, exits: ExitStateFunction
) -> DataFrame:
    """Compute entry states sequentially, folding one slice of every hot key per round.

    Each round is persisted, so a failure recomputes only that round.
    """
    hot = _exclude_last_slice(sliced, slices)
    num_rounds = slices.most_per_key - 1
    if num_rounds > 2:
        hot = materialize(hot, "slices", partition_by=[SLICE])
    state_table = Table(hot.sparkSession, new_scratch_path(hot.sparkSession, "entries"))
    entry_states_df = None
    for slice_index in range(num_rounds):
        seeded_df = union_by_name(
            hot.filter(F.col(SLICE) == slice_index), entry_states_df
        )
        state_table.append(_to_entry_states(exits(seeded_df), slices), slice_index)
        entry_states_df = state_table.read_version(TableVersion(slice_index, BATCH))
    return state_table.read()
