"""Test that the changelog of a user-defined aggregate is produced in the same pass that aggregates the rows."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillwork.jobs.readings import track_aggregate, track_aggregates
from rillwork.operators import aggregates
from rillwork.operators.runs import (
    IS_GROUP_END,
    PREVIOUS_RESULTS,
    RESULTS,
    STATE,
    paired_steps,
)
from rillwork.streaming.runner import MicroBatch
from tests.comparing import assert_rows_equal
from tests.dirty_tables import deliver, split_into_parts
from tests.streams import run_with_simulated_crash

TOLERANCE = 0.5


def _edge_case_readings() -> list[tuple]:
    """Generate duplicated synthetic readings with null ids and values, and slices where the mean emits no update."""
    rng = random.Random(0)
    values = [None, math.nan, math.inf, -0.0, 0.0, 19.0, 20.0, 20.25, 23.0]
    rows = [
        (rng.choice(["hot", "hot", "hot", "", None]), rng.choice(values))
        for _ in range(100)
    ]
    rows[30:30] = [("calm", value) for value in [20.0, *[20.25] * 60, 30.0]]
    return [
        (2 * index + copy, sensor, 0, value)
        for index, (sensor, value) in enumerate(rows)
        for copy in (0, 1)
    ]


def _expected_changelog(readings: list[tuple]) -> list[tuple]:
    changes = []
    history = defaultdict(list)
    rise_lengths = {}
    last_emitted = {}
    for seq, sensor, _, value in readings:
        if sensor is None or value is None or not math.isfinite(value):
            continue
        previous_values, updates = history[sensor], {}
        rise_lengths[sensor] = (
            rise_lengths[sensor] + 1
            if previous_values and value > previous_values[-1]
            else 1
        )
        if (
            not previous_values
            or abs(value - statistics.mean(previous_values)) > TOLERANCE
        ):
            updates["mean"] = statistics.mean([*previous_values, value])
        if rise_lengths[sensor] > last_emitted.get(("rise", sensor), 0):
            updates["rise"] = float(rise_lengths[sensor])
        for name, result in updates.items():
            retractions = (
                [(False, last_emitted[name, sensor])] if previous_values else []
            )
            for step, (is_add, agg_value) in enumerate(
                [*retractions, (True, result)], start=1
            ):
                changes.append((name, seq, step, is_add, sensor, agg_value))
            last_emitted[name, sensor] = result
        previous_values.append(value)
    return changes


def test_edge_cases_and_suppressed_updates_across_slices_and_batches(spark, tmp_path):
    aggregates_by_name = {
        "mean": aggregates.mean("value", TOLERANCE),
        "rise": aggregates.longest_rise_length("value"),
    }
    readings = _edge_case_readings()
    first, second = split_into_parts(readings, 2)
    job = partial(track_aggregates, spark, aggregates=aggregates_by_name)
    changes = run_with_simulated_crash(
        job, tmp_path, "sensor_readings", [first, [], second]
    )
    assert_rows_equal(changes, _expected_changelog(readings), tolerance=0)


@pytest.fixture
def caches(monkeypatch) -> list[tuple[bool, int]]:
    """Record, for each cached DataFrame of a batch, whether it was materialized before the writes and its row count."""
    cache_stats = []
    original_write_all = MicroBatch._write_all

    def spy_write_all(batch):
        builders = [
            df.select("*")._jdf.queryExecution().optimizedPlan().cacheBuilder()
            for df in batch._cached
        ]
        materialized = [builder.isCachedColumnBuffersLoaded() for builder in builders]
        cache_stats.extend(zip(materialized, [df.count() for df in batch._cached]))
        original_write_all(batch)

    monkeypatch.setattr(MicroBatch, "_write_all", spy_write_all)
    return cache_stats


def test_steps_are_computed_once_and_cached_only_when_needed(spark, caches, tmp_path):
    deliver(
        tmp_path / "in",
        "sensor_readings",
        [(seq, f"sensor_{seq % 20}", 0, -float(seq)) for seq in range(2000)],
    )
    changes = track_aggregate(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        aggregates.longest_rise_length(),
    )
    assert_rows_equal(
        changes, [(seq, 1, True, f"sensor_{seq}", 1) for seq in range(20)]
    )
    materialized, (reading_count, *step_counts) = zip(*caches)
    assert reading_count == 2000 and sum(step_counts) < 200
    assert all(materialized)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, "a", "b"]), st.booleans(), st.booleans())
    ),
    st.integers(1, 6),
)
def test_paired_steps_are_independent_of_arrow_batch_size(row_specs, batch_size):
    rows = [
        {
            "key": key,
            "place": index,
            RESULTS: [index] * (index % 3) if has_results else None,
            STATE: b"" if has_state else None,
        }
        for index, (key, has_results, has_state) in enumerate(
            sorted(row_specs, key=lambda row: str(row[0]))
        )
    ]
    schema = pa.schema(
        {
            "key": pa.string(),
            "place": pa.int64(),
            RESULTS: pa.list_(pa.int64()),
            STATE: pa.binary(),
        }
    )
    batches = pa.Table.from_pylist(rows, schema).to_batches(batch_size)
    actual = {
        row["place"]: row
        for batch in paired_steps(iter, ["key"], batches)
        for row in batch.to_pylist()
    }
    assert sorted(actual) == [
        row["place"] for row in rows if (row[RESULTS], row[STATE]) != (None, None)
    ]
    for key in (None, "a", "b"):
        emitted = [
            actual[row["place"]]
            for row in rows
            if row["key"] == key and row[RESULTS] is not None
        ]
        assert [row[PREVIOUS_RESULTS] for row in emitted] == [
            None,
            *[row[RESULTS] for row in emitted],
        ][:-1]
        assert not emitted or emitted[-1][IS_GROUP_END]
