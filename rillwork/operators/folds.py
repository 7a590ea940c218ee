"""User-defined aggregates and reduce functions, written in Python and run over Arrow batches.

Spark sorts the rows and streams them through the function, so no group is ever held in memory. How
a hot key is distributed across tasks depends on the function's properties:

* With a ``merge`` function, partial states are computed in parallel and then merged.
* A reduce whose dependence on old rows decays, such as exponential smoothing, runs speculatively:
  each slice starts from a state estimated from the last rows of the previous slice. If every slice's
  final state matches the next slice's initial state, the results are exact.
* Anything else is inherently sequential. The key's slices are folded one after another, each in a
  task of bounded size that passes its state to the next.

The functions must be deterministic and free of side effects, as a task may run more than once.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from rillwork.operators import runs
from rillwork.operators.runs import (
    IS_GROUP_END,
    PREVIOUS_RESULTS,
    RESULTS,
    STATE,
    RunningOutput,
)
from rillwork.operators.scans import LatestValueScan, shift_to_next_slice
from rillwork.plans import handover
from rillwork.plans.joins import union_by_name
from rillwork.plans.lineage import in_background, materialize
from rillwork.plans.slices import SLICE, SlicePlan

# Sequential folds gain no parallelism from extra slices, so each slice holds an eighth of the rows.
# The size is capped per task because every later stage reads the whole slice along with its results.
_MAX_SEQUENTIAL_SLICES = 8
_ROWS_PER_SEQUENTIAL_SLICE = 500_000


@dataclass(frozen=True)
class Aggregate:
    """A user-defined aggregate that produces one result row per key from a picklable state.

    ``add(state, *columns)`` receives one NumPy array per input column, holding consecutive rows of a
    key, and returns the new state. ``merge(earlier, later)`` is optional. ``result(state)``
    returns a tuple that matches ``schema``.

    For running results, ``running(state, *columns)`` may return the ``RunningOutput`` of all the
    rows at once; without it, ``add`` and ``result`` are called row by row. Running results are compared
    bit for bit, so a ``merge`` used with them must give exactly the same state as adding the rows would.
    """

    schema: str
    empty: Callable[[], Any]
    add: Callable[..., Any]
    result: Callable[[Any], Any]
    merge: Callable[[Any, Any], Any] | None = None
    running: Callable[..., RunningOutput] | None = None

    def rows(self, state: Any) -> list[tuple]:
        return [self.result(state)]


@dataclass(frozen=True)
class TableAggregate(Aggregate):
    """An aggregate whose ``result(state)`` returns any number of rows."""

    def rows(self, state: Any) -> list[tuple]:
        return list(self.result(state))


def make_rowwise_add(add_row: Callable[..., Any]) -> Callable[..., Any]:
    """Wrap a function of the state and a single row's values as a batch ``add`` function."""

    def add(state, *columns):
        for values in zip(*[column.tolist() for column in columns]):
            state = add_row(state, *values)
        return state

    return add


def plan_aggregate_slices(
    aggregate: Aggregate,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    row_count: int | None = None,
) -> SlicePlan:
    """Plan the slices for an aggregate. Without ``order``, the aggregate must be order-independent."""
    if not keys:
        raise ValueError(
            "an aggregate needs a key; add a constant column to aggregate all rows"
        )
    if aggregate.merge is not None:
        return (
            SlicePlan.plan(df, keys, order, row_count)
            if order
            else SlicePlan(tuple(keys), ())
        )
    if not order:
        raise ValueError("an aggregate without a merge rule needs an order")
    row_count = df.count() if row_count is None else row_count
    return SlicePlan.plan(
        df,
        keys,
        order,
        row_count,
        min_rows=row_count // _MAX_SEQUENTIAL_SLICES,
        max_rows=_ROWS_PER_SEQUENTIAL_SLICE,
    )


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    aggregate: Aggregate,
    order: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by ``keys`` and return the key columns with the aggregate's result columns."""
    results_df = _compute_final_outputs(
        df,
        plan_aggregate_slices(aggregate, df, keys, order),
        columns,
        aggregate,
        None,
        as_results=True,
    )
    return results_df.select(*keys, F.inline(RESULTS))


def compute_final_states(
    df: DataFrame,
    slices: SlicePlan,
    columns: Sequence[str],
    aggregate: Aggregate,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return each key's pickled ``STATE`` after all its rows. ``seeds`` holds the initial states."""
    return _compute_final_outputs(
        df, slices, columns, aggregate, seeds, as_results=False
    )


def _compute_final_outputs(
    df: DataFrame,
    slices: SlicePlan,
    columns: Sequence[str],
    aggregate: Aggregate,
    seeds: DataFrame | None,
    as_results: bool,
) -> DataFrame:
    """Return each key's final ``STATE``, or with ``as_results`` the ``RESULTS`` computed from it in the last fold."""
    inputs = _select_inputs(df, slices, columns)
    keys = slices.keys
    if not slices.order:
        partial_states = _fold_groups(
            aggregate, columns, inputs.sortWithinPartitions(*keys), keys
        )
        return _fold_groups(
            aggregate,
            (),
            _repartition_and_sort(union_by_name(partial_states, seeds), keys, ()),
            keys,
            as_results,
        )

    sliced = slices.assign(union_by_name(inputs, seeds))
    fold_slices = partial(_fold_slices, aggregate, columns, slices)
    if not slices.cuts:
        return fold_slices(sliced, as_results).drop(SLICE)
    if aggregate.merge is not None:
        return _fold_groups(
            aggregate,
            (),
            _repartition_and_sort(fold_slices(sliced), keys, [SLICE]),
            keys,
            as_results,
        )
    unsplit_outputs = fold_slices(sliced.where(~slices.is_cut), as_results)
    with in_background(
        df.sparkSession, lambda: materialize(unsplit_outputs, "states")
    ) as unsplit_future:
        initial_states = handover.in_turns(sliced, slices, fold_slices)
        split_outputs = fold_slices(
            union_by_name(sliced.where(slices.is_cut), initial_states).where(
                F.col(SLICE) == slices.last
            ),
            as_results,
        )
        return union_by_name(unsplit_future.result(), split_outputs).drop(SLICE)


def with_results(states: DataFrame, aggregate: Aggregate) -> DataFrame:
    """Add a ``results`` column with the array of result rows for each state."""
    result_type = _get_result_type(aggregate)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def compute_results(states: pa.Array) -> pa.Array:
        return pa.array(
            [aggregate.rows(pickle.loads(state)) for state in states.to_pylist()],
            arrow_type,
        )

    return states.withColumn(RESULTS, compute_results(STATE))


def compute_running_results(
    df: DataFrame,
    slices: SlicePlan,
    columns: Sequence[str],
    aggregate: Aggregate,
    seeds: DataFrame | None = None,
    paired: bool = False,
) -> DataFrame:
    """Return each row's key and order columns with the ``results`` after that row, or null if it emits nothing.

    A key's last row, and a few others, also carry the pickled ``STATE`` after them. With ``paired``, rows include
    the previous results within their slice, as ``to_changelog`` requires, and a row that emits nothing is returned
    only if it carries a state.
    """

    def merge_states(earlier: bytes, later: bytes) -> bytes:
        return runs.serialize_state(
            aggregate.merge(pickle.loads(earlier), pickle.loads(later))
        )

    sliced = slices.assign(union_by_name(_select_inputs(df, slices, columns), seeds))
    fold_slices = partial(_fold_slices, aggregate, columns, slices)
    if not slices.cuts:
        initial_states = None
    elif aggregate.merge is None:
        initial_states = handover.in_turns(sliced, slices, fold_slices)
    else:
        initial_states = shift_to_next_slice(
            _reduce_groups(
                merge_states,
                STATE,
                fold_slices(sliced.where(slices.is_cut)),
                slices.keys,
                [SLICE],
            ),
            slices,
        )

    passthrough_columns = [*(slices.groups if paired else slices.keys), *slices.order]
    result_type = _get_result_type(aggregate)
    process_batches = partial(
        runs.result_steps,
        aggregate,
        list(columns),
        slices.groups,
        passthrough_columns,
        to_arrow_type(result_type),
    )
    sorted_df = _repartition_and_sort(
        union_by_name(sliced, initial_states), slices.groups, slices.order
    )
    schema = (
        sorted_df.select(*passthrough_columns)
        .schema.add(RESULTS, result_type)
        .add(STATE, "binary")
    )
    if paired:
        process_batches = partial(runs.paired_steps, process_batches, slices.groups)
        schema = schema.add(PREVIOUS_RESULTS, result_type).add(IS_GROUP_END, "boolean")
    return sorted_df.mapInArrow(process_batches, schema).drop(SLICE)


def running_reduce(
    df: DataFrame,
    slices: SlicePlan,
    value: str,
    function: Callable[[Any, Any], Any],
    seeds: DataFrame | None = None,
    persist: Callable[[DataFrame], DataFrame] = lambda df: materialize(df, "steps"),
) -> DataFrame:
    """Replace ``value`` with ``function(previous result, value)``. A key's first row keeps its value.

    ``seeds`` holds each key's prior result in ``value``. ``persist`` materializes DataFrames that are read twice.
    """

    def reduce_slices(slice_df: DataFrame) -> DataFrame:
        return _reduce_groups(function, value, slice_df, slices.groups, slices.order)

    def get_last_values(reduced_df: DataFrame) -> DataFrame:
        return LatestValueScan(value).summarise(reduced_df, slices.groups, slices.order)

    sliced = slices.assign(
        union_by_name(df.select(*slices.keys, *slices.order, value), seeds)
    )
    unsplit_results = reduce_slices(sliced.where(~slices.is_cut))
    split_results = None
    if slices.cuts:
        hot_df = sliced.where(slices.is_cut)
        split_results = handover.fold_speculatively(
            hot_df, slices, reduce_slices, get_last_values, persist
        )
        if split_results is None:
            split_results = reduce_slices(
                union_by_name(
                    hot_df,
                    handover.in_turns(
                        hot_df,
                        slices,
                        lambda slice_df: get_last_values(reduce_slices(slice_df)),
                    ),
                )
            )
    return (
        union_by_name(unsplit_results, split_results)
        .where(F.isnotnull(slices.order[0]))
        .drop(SLICE)
    )


def _get_result_type(aggregate: Aggregate) -> ArrayType:
    return ArrayType(StructType.fromDDL(aggregate.schema))


def _select_inputs(
    df: DataFrame, slices: SlicePlan, columns: Sequence[str]
) -> DataFrame:
    required_columns = dict.fromkeys([*slices.keys, *slices.order, *columns])
    return df.select(*required_columns, F.lit(None).cast("binary").alias(STATE))


def _repartition_and_sort(
    df: DataFrame, group_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return df.repartition(*group_columns).sortWithinPartitions(*group_columns, *order)


def _fold_groups(
    aggregate: Aggregate,
    columns: Sequence[str],
    sorted_df: DataFrame,
    group_columns: Sequence[str],
    as_results: bool = False,
) -> DataFrame:
    """Fold each run of consecutive rows with equal ``group_columns`` into one state, or into its results.

    Results are computed in the same UDF, since a second UDF would need a second Python worker for every task.
    """
    projected_df = sorted_df.select(*dict.fromkeys([*group_columns, *columns]), STATE)
    fold = partial(runs.final_states, aggregate, list(columns), list(group_columns))
    if not as_results:
        return projected_df.mapInArrow(
            fold, projected_df.select(*group_columns, STATE).schema
        )
    result_type = _get_result_type(aggregate)
    fold_and_finalize = partial(
        runs.final_results, aggregate, fold, to_arrow_type(result_type)
    )
    return projected_df.mapInArrow(
        fold_and_finalize,
        StructType([*projected_df.select(*group_columns).schema]).add(
            RESULTS, result_type
        ),
    )


def _fold_slices(
    aggregate: Aggregate,
    columns: Sequence[str],
    slices: SlicePlan,
    sliced: DataFrame,
    as_results: bool = False,
) -> DataFrame:
    return _fold_groups(
        aggregate,
        columns,
        _repartition_and_sort(sliced, slices.groups, slices.order),
        slices.groups,
        as_results,
    )


def _reduce_groups(
    function: Callable,
    value: str,
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    reduce_batches = partial(runs.reduce_steps, function, value, list(group_columns))
    return _repartition_and_sort(df, group_columns, order).mapInArrow(
        reduce_batches, df.schema.toNullable()
    )
