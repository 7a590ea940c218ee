"""Built-in user-defined aggregates, which also serve as examples for custom ones. All expect finite values."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

import numpy as np

from rillwork.functions import limbs
from rillwork.functions.numbers import MIN_DOUBLE
from rillwork.operators.folds import Aggregate, TableAggregate
from rillwork.operators.runs import RaggedResults, RunningOutput


def mean(name: str = "avg_temp", tolerance: float | None = None) -> Aggregate:
    """Compute the arithmetic mean. The sum is exact, so the result is bit-identical under any partitioning.

    A value within ``tolerance`` of the previous mean is included, but is not reported as a change.
    """

    def add(state, values):
        return state[0] + limbs.total(values), state[1] + len(values)

    def result(state):
        return (
            (
                state[0] / (state[1] << -limbs.BITS * limbs.LOWEST_BIN)
                if state[1]
                else math.nan
            ),
        )

    def running(state, values):
        counts = np.arange(state[1] + 1, state[1] + len(values) + 1)
        means = limbs.quotients(*limbs.running_totals(state[0], values), counts)
        with np.errstate(over="ignore"):
            is_suppressed = (
                tolerance is not None
                and np.abs(values - np.append(result(state), means[:-1])) <= tolerance
            )
        return RunningOutput(add(state, values), [means], is_suppressed)

    return Aggregate(
        schema=f"{name} DOUBLE",
        empty=lambda: (0, 0),
        add=add,
        merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
        result=result,
        running=running,
    )


def moments() -> Aggregate:
    """Compute count, mean and population standard deviation. The state is (count, mean, sum of squared deviations)."""

    def merge(left, right):
        if not left[0]:
            return right
        count = left[0] + right[0]
        delta = right[1] - left[1]
        return (
            count,
            left[1] + delta * right[0] / count,
            left[2] + right[2] + delta * delta * left[0] * right[0] / count,
        )

    def add(state, values):
        # Shift by the first value so that identical values have exactly zero variance.
        offsets = values - values[0]
        mean_offset = float(offsets.sum()) / len(values)
        offsets -= mean_offset
        return merge(
            state,
            (len(values), float(values[0]) + mean_offset, float(offsets @ offsets)),
        )

    return Aggregate(
        schema="cnt BIGINT, avg_temp DOUBLE, stddev_temp DOUBLE",
        empty=lambda: (0, 0.0, 0.0),
        add=add,
        merge=merge,
        result=lambda state: (state[0], state[1], math.sqrt(state[2] / state[0])),
    )


def _find_increasing_runs(
    values: np.ndarray, last_value: float, current_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index (negative if in an earlier batch) and length so far of each row's increasing run."""
    indices = np.arange(len(values))
    run_starts = np.maximum.accumulate(
        np.where(values > np.append(last_value, values[:-1]), -current_length, indices)
    )
    return run_starts, indices - run_starts + 1


def longest_rise_length(name: str = "rise_length") -> Aggregate:
    """Compute the length of the longest strictly increasing run. Merging partial states is not supported."""

    def running(state, values):
        last_value, current_length, max_length = state
        _, lengths = _find_increasing_runs(values, last_value, current_length)
        max_lengths = np.maximum(np.maximum.accumulate(lengths), max_length)
        return RunningOutput(
            (float(values[-1]), int(lengths[-1]), int(max_lengths[-1])), [max_lengths]
        )

    return Aggregate(
        schema=f"{name} BIGINT",
        empty=lambda: (math.inf, 0, 0),
        add=lambda state, values: running(state, values).state,
        result=lambda state: (state[2],),
        running=running,
    )


def longest_increasing_run() -> Aggregate:
    """Find the longest strictly increasing run in ordered ``(seq, value)`` rows. The earliest run wins a tie."""

    def add(state, seqs, values):
        count, last_value, current_length, current_start, longest_run = state
        run_starts, lengths = _find_increasing_runs(values, last_value, current_length)

        def get_start_seq(index):
            return (
                int(seqs[run_starts[index]])
                if run_starts[index] >= 0
                else current_start
            )

        end = int(lengths.argmax())
        if lengths[end] > longest_run[0]:
            longest_run = (int(lengths[end]), get_start_seq(end), int(seqs[end]))
        return (
            count + len(values),
            float(values[-1]),
            int(lengths[-1]),
            get_start_seq(-1),
            longest_run,
        )

    return Aggregate(
        schema="cnt BIGINT, rise_length BIGINT, start_seq BIGINT, end_seq BIGINT",
        empty=lambda: (0, math.inf, 0, None, (0, None, None)),
        add=add,
        result=lambda state: (state[0], *state[-1]),
    )


def histogram(width: float = 5.0) -> TableAggregate:
    """Emit one row per non-empty bin, with its count and its fraction of the key's values."""

    def merge(counts, other):
        counts.update(other)
        return counts

    def add(counts, values):
        return merge(counts, (values // width * width + 0.0).tolist())

    def result(counts):
        total = counts.total()
        return [
            (bin_start, count, count / total)
            for bin_start, count in sorted(counts.items())
        ]

    return TableAggregate(
        "band_low DOUBLE, cnt BIGINT, share DOUBLE", Counter, add, result, merge
    )


def highest(k: int = 2, name: str = "temp") -> TableAggregate:
    """Emit the top ``k`` values with their ranks. Unfilled ranks are padded with ``MIN_DOUBLE``."""

    def merge(top_k, other):
        return sorted(top_k + other, reverse=True)[:k]

    def running(top_k, values):
        # Each rank keeps the larger of its current and incoming value; the smaller one cascades to the next rank.
        running_top_k = np.empty((len(values), k))
        for rank, current_value in enumerate(top_k):
            running_max = np.maximum.accumulate(np.append(current_value, values))
            running_top_k[:, rank], values = running_max[1:], np.minimum(
                running_max[:-1], values
            )
        return RunningOutput(
            running_top_k[-1].tolist(),
            [running_top_k, np.tile(np.arange(1, k + 1), (len(running_top_k), 1))],
        )

    return TableAggregate(
        schema=f"{name} DOUBLE, rank INT",
        empty=lambda: [MIN_DOUBLE] * k,
        add=lambda top_k, values: merge(top_k, values.tolist()),
        merge=merge,
        result=lambda top_k: zip(top_k, range(1, k + 1)),
        running=running,
    )


def most_frequent(name: str = "temp") -> TableAggregate:
    """Emit the modes in ascending order, with their frequency as ``cnt``. The row count varies with ties.

    The state is the distinct values and their counts.
    """

    def merge(left, right):
        values, inverse = np.unique(
            np.append(left[0], right[0]) + 0.0, return_inverse=True
        )
        return values, np.bincount(inverse, np.append(left[1], right[1])).astype(
            np.int64
        )

    def add(state, values):
        return merge(state, (values, np.ones(len(values), np.int64)))

    def result(state):
        max_count = int(state[1].max(initial=0))
        return [
            (value, max_count) for value in state[0][state[1] == max_count].tolist()
        ]

    def running(state, values):
        new_state = add(state, values)
        previous_max = state[1].max(initial=0)
        order = np.argsort(values, kind="stable")
        counts = np.empty(len(values), np.int64)
        later_duplicates = np.searchsorted(
            values[order], values[order], "right"
        ) - np.arange(1, len(values) + 1)
        counts[order] = (
            new_state[1][np.searchsorted(new_state[0], values[order])]
            - later_duplicates
        )
        max_counts = np.maximum.accumulate(np.maximum(counts, previous_max))

        # List values as they reach the maximum count. Each step's modes are the trailing entries with that count.
        is_mode = counts == max_counts
        previous_modes = state[0][state[1] == previous_max]
        mode_history = np.append(previous_modes, values[is_mode] + 0.0)
        end_offsets = len(previous_modes) + np.cumsum(is_mode)
        sizes = end_offsets - np.searchsorted(
            np.append(np.full(len(previous_modes), previous_max), max_counts[is_mode]),
            max_counts,
        )
        step_ids = np.repeat(np.arange(len(values)), sizes)
        modes = mode_history[
            np.arange(len(step_ids)) + (end_offsets - np.cumsum(sizes))[step_ids]
        ]
        return RunningOutput(
            new_state,
            RaggedResults(
                sizes, [modes[np.lexsort([modes, step_ids])], max_counts[step_ids]]
            ),
        )

    return TableAggregate(
        f"{name} DOUBLE, cnt BIGINT",
        lambda: (np.empty(0), np.empty(0, np.int64)),
        add,
        result,
        merge,
        running,
    )


def exponential_smoothing(
    decay: float = 0.8, alpha: float = 0.2
) -> Callable[[float, float], float]:
    """Return a reduce function that weights the previous result by ``decay`` and the new value by ``alpha``."""
    return lambda smoothed, value: decay * smoothed + alpha * value
