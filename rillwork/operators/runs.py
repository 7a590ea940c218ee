"""Worker-side execution of user-defined functions, processing sorted Arrow batches group by group.

A group's rows are consecutive and may span batches. Only one state is held at a time.
A row with a pickled ``STATE`` summarises earlier rows and precedes the group's data rows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import TYPE_CHECKING, Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

if TYPE_CHECKING:
    from rillwork.operators.folds import Aggregate

STATE = "_state"
RESULTS = "results"
PREVIOUS_RESULTS = "previous_results"
IS_GROUP_END = "_closes"

Batches = Iterable[pa.RecordBatch]


class GroupRun(NamedTuple):
    """Consecutive rows of one group within a batch. ``opens`` is false if the group began in an earlier batch."""

    opens: bool
    start: int
    end: int


class RaggedResults(NamedTuple):
    """Variable-length results: the result count for each input row (possibly 0) and the flattened result columns."""

    sizes: np.ndarray
    columns: Sequence[np.ndarray]


class RunningOutput(NamedTuple):
    """The output of an aggregate's ``running`` function for consecutive rows.

    ``results`` has one array per result column, with an entry per input row. A table aggregate returns
    either matrices with a row per input row, or ``RaggedResults``. ``silent`` marks rows that update
    the state without emitting a change.
    """

    state: Any
    results: Sequence[np.ndarray] | RaggedResults
    silent: np.ndarray | bool = False

    @property
    def ragged(self) -> RaggedResults:
        if hasattr(self.results, "sizes"):
            return self.results
        shape = np.shape(self.results[0])
        return RaggedResults(np.full(shape[0], math.prod(shape[1:])), self.results)


def serialize_state(state: Any) -> bytes:
    """Serialize with pickle for speed, falling back to cloudpickle for classes that workers can't import."""
    try:
        return pickle.dumps(state)
    except (pickle.PicklingError, AttributeError):
        return cloudpickle.dumps(state)


def _keys_equal(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compare element-wise with grouping semantics: null equals null and NaN equals NaN."""
    is_equal = pc.equal(left, right)
    if pa.types.is_floating(left.type):
        is_equal = pc.or_(is_equal, pc.and_(pc.is_nan(left), pc.is_nan(right)))
    return pc.coalesce(is_equal, pc.and_(left.is_null(), right.is_null())).to_numpy(
        zero_copy_only=False
    )


def _iter_group_runs(
    batches: Batches, groups: list[str]
) -> Iterator[tuple[pa.RecordBatch, list[GroupRun]]]:
    last_row = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        is_group_start = np.zeros(batch.num_rows, dtype=bool)
        is_group_start[0] = last_row is None
        for name in groups:
            key = batch.column(name)
            previous_key = key[:1] if last_row is None else last_row.column(name)
            is_group_start |= ~_keys_equal(
                key, pa.concat_arrays([previous_key, key[:-1]])
            )
        last_row = batch.slice(batch.num_rows - 1)
        bounds = np.union1d(
            [0, batch.num_rows], np.flatnonzero(is_group_start)
        ).tolist()
        yield batch, [
            GroupRun(bool(is_group_start[start]), start, end)
            for start, end in pairwise(bounds)
        ]


class _UnpackedBatch:
    """A batch split into serialized states and data rows, with the input columns converted to NumPy arrays."""

    def __init__(self, batch: pa.RecordBatch, columns: list[str]):
        is_data_row = batch.column(STATE).is_null()
        self.rows = batch.filter(is_data_row)
        self._arrays = [
            self.rows.column(name).to_numpy(zero_copy_only=False) for name in columns
        ]
        self._rows_before = [
            0,
            *np.cumsum(is_data_row.to_numpy(zero_copy_only=False)).tolist(),
        ]
        self._states = batch.column(STATE).drop_null().to_pylist()

    def states_of(self, run: GroupRun) -> list:
        start = run.start - self._rows_before[run.start]
        end = run.end - self._rows_before[run.end]
        return [pickle.loads(state) for state in self._states[start:end]]

    def places_of(self, run: GroupRun) -> range:
        return range(self._rows_before[run.start], self._rows_before[run.end])

    def values(self, start: int, end: int) -> list[np.ndarray]:
        return [array[start:end] for array in self._arrays]


def final_states(
    aggregate: Aggregate, columns: list[str], groups: list[str], batches: Batches
) -> Batches:
    """Yield one row per group with its final state, by merging its partial states and then adding its data rows."""

    def append_states(keys: pa.RecordBatch, states: list[bytes]) -> pa.RecordBatch:
        return keys.append_column(STATE, pa.array(states, pa.binary()))

    # Any value, including None, is a valid state, so an empty list represents "no state yet".
    pending_key, pending_state = None, []
    for batch, runs in _iter_group_runs(batches, groups):
        unpacked = _UnpackedBatch(batch, columns)
        finished_states = []
        for run in runs:
            if run.opens and pending_state:
                finished_states.append(serialize_state(pending_state.pop()))
            for state in unpacked.states_of(run):
                pending_state = [
                    aggregate.merge(pending_state[0], state) if pending_state else state
                ]
            if indices := unpacked.places_of(run):
                state = pending_state[0] if pending_state else aggregate.empty()
                pending_state = [
                    aggregate.add(state, *unpacked.values(indices.start, indices.stop))
                ]
        keys = batch.select(groups).take(
            pa.array([run.start for run in runs if run.opens], pa.int64())
        )
        keys = keys if pending_key is None else pa.concat_batches([pending_key, keys])
        pending_key = keys.slice(len(finished_states))
        yield append_states(keys.slice(0, len(finished_states)), finished_states)
    if pending_state:
        yield append_states(pending_key, [serialize_state(pending_state[0])])


def final_results(
    aggregate: Aggregate,
    fold: Callable[[Batches], Batches],
    of_type: pa.DataType,
    batches: Batches,
) -> Batches:
    """Apply ``fold`` and replace each state with the ``RESULTS`` computed from it."""
    for state_batch in fold(batches):
        results = [
            aggregate.rows(pickle.loads(state))
            for state in state_batch.column(STATE).to_pylist()
        ]
        yield state_batch.drop_columns([STATE]).append_column(
            RESULTS, pa.array(results, of_type)
        )


def _to_list_array(steps: list[RunningOutput], of_type: pa.ListType) -> pa.Array:
    """Build a list array with the result rows for each input row of ``steps``, or null for silent rows."""
    sizes, step_columns = zip(*(step.ragged for step in steps))
    columns = [np.concatenate(parts, axis=None) for parts in zip(*step_columns)]
    fields = list(of_type.value_type)
    arrays = [
        pa.array(column).cast(field.type) for column, field in zip(columns, fields)
    ]
    rows = pa.StructArray.from_arrays(arrays, fields=fields)
    is_silent = np.concatenate(
        [np.broadcast_to(step.silent, len(size)) for step, size in zip(steps, sizes)]
    )
    offsets = pa.array(np.cumsum(np.concatenate([[0], *sizes])), pa.int32())
    if offsets[-1].as_py() != len(rows):
        raise ValueError(
            f"the steps have {len(rows)} result rows, but their sizes add up to {offsets[-1]}"
        )
    return pa.ListArray.from_arrays(
        offsets, rows, type=of_type, mask=pa.array(is_silent)
    )


def result_steps(
    aggregate: Aggregate,
    columns: list[str],
    groups: list[str],
    kept: list[str],
    of_type: pa.DataType,
    batches: Batches,
) -> Batches:
    """Yield the ``kept`` columns of each data row with the aggregate's running ``results``, including that row.

    The last row of each run also carries the updated ``STATE``.
    """
    state = None
    for batch, runs in _iter_group_runs(batches, groups):
        unpacked = _UnpackedBatch(batch, columns)
        results = []
        states = [None] * unpacked.rows.num_rows
        for run in runs:
            if run.opens:
                (state,) = unpacked.states_of(run) or [aggregate.empty()]
            if not (indices := unpacked.places_of(run)):
                continue
            if aggregate.running:
                results.append(
                    aggregate.running(
                        state, *unpacked.values(indices.start, indices.stop)
                    )
                )
                state = results[-1].state
            else:
                for index in indices:
                    state = aggregate.add(state, *unpacked.values(index, index + 1))
                    results.append(aggregate.rows(state))
            states[indices[-1]] = serialize_state(state)
        if results:
            results_array = (
                _to_list_array(results, of_type)
                if aggregate.running
                else pa.array(results, of_type)
            )
            rows = unpacked.rows.select(kept).append_column(RESULTS, results_array)
            yield rows.append_column(STATE, pa.array(states, pa.binary()))


def paired_steps(
    steps: Callable[[Batches], Batches], groups: list[str], batches: Batches
) -> Batches:
    """Apply ``steps`` and add ``PREVIOUS_RESULTS``: the results last emitted for the row's group, if any.

    ``IS_GROUP_END`` flags the last row with results in each run. Silent rows are dropped unless they have a ``STATE``.
    """
    carried_results = None
    for batch, runs in _iter_group_runs(steps(batches), groups):
        results = batch.column(RESULTS)
        indices = np.flatnonzero(results.is_valid().to_numpy(zero_copy_only=False))
        emitted = batch.take(indices)
        run_ids = np.searchsorted([run.end for run in runs], indices, "right")
        # Lag the results by one row within each run, carrying them over when a group spans batches.
        shifted = pa.concat_arrays(
            [
                pa.nulls(1, results.type) if runs[0].opens else carried_results,
                emitted.column(RESULTS),
            ]
        )
        crosses_run_boundary = np.diff(run_ids, prepend=0, append=len(runs) - 1) > 0
        previous = shifted.take(
            pa.array(np.arange(len(shifted)), mask=crosses_run_boundary)
        )
        is_run_end = pa.array(np.diff(run_ids, append=len(runs)) > 0)
        carried_results = previous[-1:]
        yield emitted.append_column(PREVIOUS_RESULTS, previous[:-1]).append_column(
            IS_GROUP_END, is_run_end
        )

        silent_rows = batch.filter(
            pc.and_(results.is_null(), batch.column(STATE).is_valid())
        )
        if silent_rows.num_rows:
            unpaired = silent_rows.append_column(
                PREVIOUS_RESULTS, silent_rows.column(RESULTS)
            )
            yield unpaired.append_column(
                IS_GROUP_END, pa.repeat(False, silent_rows.num_rows)
            )


def reduce_steps(
    function: Callable, value: str, groups: list[str], batches: Batches
) -> Batches:
    """Yield every row with ``value`` replaced by the running reduction of its group."""
    carry = None
    for batch, runs in _iter_group_runs(batches, groups):
        column = batch.column(value)
        is_non_null_numeric = column.null_count == 0 and (
            pa.types.is_floating(column.type) or pa.types.is_integer(column.type)
        )
        values = (
            column.to_numpy().tolist() if is_non_null_numeric else column.to_pylist()
        )
        if not runs[0].opens:
            values[0] = function(carry, values[0])
        results = [
            result
            for run in runs
            for result in accumulate(values[run.start : run.end], function)
        ]
        carry = results[-1]
        yield batch.set_column(
            batch.schema.get_field_index(value), value, pa.array(results, column.type)
        )
