"""Test user-defined aggregates and reduce functions against plain Python reference implementations."""

from __future__ import annotations

import math
import statistics
from dataclasses import replace
from functools import partial
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillwork.jobs.readings import keep_aggregate, reduce_temperatures, track_aggregate
from rillwork.jobs.sensor_streams import hash_ids
from rillwork.operators import aggregates
from rillwork.operators.folds import (
    Aggregate,
    TableAggregate,
    aggregate_by_key,
    plan_aggregate_slices,
    make_rowwise_add,
    running_reduce,
)
from rillwork.operators.runs import RaggedResults, RunningOutput
from rillwork.plans import handover
from rillwork.plans.slices import SlicePlan
from rillwork.queries.aggregates import sensor_moments, smoothed_temperatures
from rillwork.streaming.runner import Pace
from tests import brute_force, dirty_tables
from tests.comparing import assert_rows_equal
from tests.streams import add_text_file, delete_last_commit

READINGS_BY_SENSOR = brute_force.group_by_sensor(
    dirty_tables.generate_table_rows("sensor_readings")
)


def _expected_running_results(function) -> list[tuple]:
    return [
        (row[0], sensor, value)
        for sensor, rows in READINGS_BY_SENSOR.items()
        for row, value in zip(rows, accumulate([row[3] for row in rows], function))
    ]


def _numbers(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id AS seq",
        "if(id % 4 = 0, 'cold', 'hot') AS key",
        "double(id * 7919 % 101) AS value",
    )


def test_smoothing_matches_reference_exactly(spark, dirty_dir):
    assert_rows_equal(
        smoothed_temperatures(spark, str(dirty_dir)),
        _expected_running_results(lambda acc, x: 0.8 * acc + 0.2 * x),
        tolerance=0,
    )


def test_reduce_resumes_after_crash(spark, tmp_path):
    reduce_fn = lambda acc, value: max(value, acc - 1)
    for rows in dirty_tables.split_into_parts(
        dirty_tables.generate_table_rows("sensor_readings"), 2
    ):
        dirty_tables.deliver(tmp_path / "in", "sensor_readings", rows)
        session = spark.newSession()
        session.conf.set("spark.rillwork.minSliceRows", "60")
        result_df = reduce_temperatures(
            session, str(tmp_path / "in"), str(tmp_path / "out"), reduce_fn
        )
        delete_last_commit(tmp_path / "out")
    assert_rows_equal(result_df, _expected_running_results(reduce_fn), tolerance=0)


@pytest.mark.parametrize(
    ("function", "needs_turns"),
    [
        (aggregates.exponential_smoothing(0.5, 0.5), False),
        (lambda acc, value: (3 * acc + value) % 1009, True),
    ],
    ids=["forgets", "remembers"],
)
def test_hot_key_runs_sequentially_only_if_reduce_depends_on_full_history(
    spark, monkeypatch, function, needs_turns
):
    original_in_turns, calls = handover.in_turns, []
    monkeypatch.setattr(
        handover, "in_turns", lambda *args: calls.append(1) or original_in_turns(*args)
    )
    df = _numbers(spark, 2000)
    slices = SlicePlan.plan(df, ["key"], ["seq"], min_rows=250)
    assert slices.most_per_key > 4

    expected = []
    for key in ("hot", "cold"):
        seqs = [seq for seq in range(2000) if (seq % 4 == 0) == (key == "cold")]
        expected += [
            (key, *step)
            for step in zip(
                seqs, accumulate([float(seq * 7919 % 101) for seq in seqs], function)
            )
        ]
    assert_rows_equal(
        running_reduce(df, slices, "value", function), expected, tolerance=0
    )
    assert bool(calls) == needs_turns


def test_reduce_supports_non_numeric_values_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, None), (1, 3, "c"), (None, 4, "d")],
        "key INT, seq INT, text STRING",
    )
    result_df = running_reduce(
        df,
        SlicePlan.plan(df, ["key"], ["seq"]),
        "text",
        lambda acc, text: f"{acc}+{text}",
    )
    assert_rows_equal(
        result_df, [(1, 1, "a"), (1, 2, "a+None"), (1, 3, "a+None+c"), (None, 4, "d")]
    )


@pytest.mark.parametrize(
    "merge", [None, lambda left, right: left + right], ids=["in turns", "merged"]
)
def test_ordered_aggregate_receives_rows_in_order(spark, merge):
    collect_seqs = Aggregate(
        "seqs ARRAY<BIGINT>",
        list,
        lambda acc, seqs: acc + seqs.tolist(),
        lambda acc: (acc,),
        merge,
    )
    large_seq_df = _numbers(spark, 160).withColumn("seq", F.col("seq") + 2**60)
    actual = dict(
        aggregate_by_key(
            large_seq_df, ["key"], ["seq"], collect_seqs, order=["seq"]
        ).collect()
    )
    assert actual["hot"] == [2**60 + seq for seq in range(160) if seq % 4]
    assert actual["cold"] == [2**60 + seq for seq in range(0, 160, 4)]


def test_aggregate_supports_null_and_nan_keys_and_custom_state_objects(spark):
    class Counter:
        def __init__(self, count=0):
            self.count = count

    count_aggregate = Aggregate(
        schema="cnt INT",
        empty=Counter,
        add=make_rowwise_add(lambda state, _: Counter(state.count + 1)),
        result=lambda state: (state.count,),
        merge=lambda left, right: Counter(left.count + right.count),
    )
    df = spark.createDataFrame(
        [(key, "x", 1) for key in [None, math.nan, 1.0] * 50],
        "key DOUBLE, other STRING, value INT",
    )
    assert_rows_equal(
        aggregate_by_key(df, ["key", "other"], ["value"], count_aggregate),
        [(None, "x", 50), (math.nan, "x", 50), (1.0, "x", 50)],
    )


def test_aggregate_without_merge_requires_order(spark):
    with pytest.raises(ValueError, match="order"):
        aggregate_by_key(
            _numbers(spark, 1),
            ["key"],
            ["seq", "value"],
            aggregates.longest_increasing_run(),
        )


def test_constant_values_have_exactly_zero_variance(spark, dirty_dir):
    assert tuple(
        sensor_moments(spark, str(dirty_dir)).filter("id = 'steady'").first()
    ) == ("steady", 3, 0.1, 0.0)


def test_key_is_deleted_when_aggregate_returns_no_rows(spark, tmp_path):
    last_if_positive = TableAggregate(
        "last DOUBLE",
        lambda: None,
        lambda _, values: float(values[-1]),
        lambda last: [(last,)] if last > 0 else [],
    )
    dirty_tables.deliver(
        tmp_path / "in", "sensor_readings", [(1, "a", 0, 5.0), (2, "b", 0, 6.0)]
    )
    dirty_tables.deliver(
        tmp_path / "in", "sensor_readings", [(3, "a", 0, -1.0), (4, "b", 0, 6.0)]
    )
    source = str(tmp_path / "in")
    trigger = Pace(files_per_batch=1)
    assert_rows_equal(
        keep_aggregate(
            spark, source, str(tmp_path / "table"), last_if_positive, pace=trigger
        ),
        [("b", 6.0)],
    )
    changes = track_aggregate(
        spark, source, str(tmp_path / "changes"), last_if_positive, pace=trigger
    )
    assert_rows_equal(
        changes,
        [(1, 1, True, "a", 5.0), (2, 1, True, "b", 6.0), (3, 1, False, "a", 5.0)],
    )


def test_scalar_udf_can_be_passed_by_name(spark, tmp_path):
    add_text_file(tmp_path / "in", ["ab,1,2"])
    spark.udf.register("shout", F.udf(lambda text: text.upper(), "string"))
    assert (
        hash_ids(spark, str(tmp_path / "in"), str(tmp_path / "out"), function="shout")
        .first()
        .id_hash
        == "AB"
    )


@pytest.mark.parametrize(
    ("slice_rows", "batches"),
    [(10**9, 1), (9000, 1), (9000, 3)],
    ids=["whole", "cut", "batches"],
)
def test_constant_mean_emits_single_insert(spark, tmp_path, slice_rows, batches):
    session = spark.newSession()
    session.conf.set("spark.rillwork.minSliceRows", slice_rows)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7001)
    for rows in dirty_tables.split_into_parts(
        [(seq, "stuck", 0, 21.3) for seq in range(100_000)], batches
    ):
        dirty_tables.deliver(tmp_path / "in", "sensor_readings", rows)
    paths = str(tmp_path / "in"), str(tmp_path / "out")
    changes = track_aggregate(
        session, *paths, aggregates.mean(), pace=Pace(files_per_batch=1)
    )
    assert_rows_equal(changes, [(0, 1, True, "stuck", 21.3)], tolerance=0)


@pytest.mark.parametrize(
    "make",
    [aggregates.mean, aggregates.longest_rise_length, partial(aggregates.highest, 3)],
)
def test_vectorized_running_results_match_rowwise_add(make):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [
            rng.integers(-3, 9, 60) / 10,
            [1e300, 5e-324, -1e300, 0.0],
            rng.normal(size=40),
        ]
    )
    aggregate, expected, actual = make(), [], []
    rowwise_state = aggregate.empty()
    vectorized_state = aggregate.empty()
    for i in range(len(values)):
        rowwise_state = aggregate.add(rowwise_state, values[i : i + 1])
        expected += aggregate.rows(rowwise_state)
    for batch in np.array_split(values, 4):
        vectorized_state, results, _ = aggregate.running(vectorized_state, batch)
        actual += zip(*[column.ravel().tolist() for column in results])
    assert actual == expected and vectorized_state == rowwise_state


_SAMPLED_VALUES = st.sampled_from([-0.0, 0.0, 5.0, 7.0, 20.1, -3.0])


@given(st.lists(_SAMPLED_VALUES), st.lists(_SAMPLED_VALUES, min_size=1))
def test_running_most_frequent_matches_modes_of_each_prefix(prior_values, values):
    aggregate = aggregates.most_frequent()
    output = aggregate.running(
        aggregate.add(aggregate.empty(), np.array(prior_values)), np.array(values)
    )
    prefixes = [prior_values + values[: i + 1] for i in range(len(values))]
    expected = [
        [(mode, prefix.count(mode)) for mode in sorted(statistics.multimode(prefix))]
        for prefix in prefixes
    ]
    sizes, columns = output.results
    assert sizes.tolist() == list(map(len, expected)) and list(zip(*columns)) == sum(
        expected, []
    )
    assert aggregate.rows(output.state) == expected[-1]


def test_ragged_results_allow_empty_steps_and_avoid_per_row_calls(spark, tmp_path):
    """The aggregate emits rows 1 through the latest value, so a value of 0 produces no rows."""

    def compute_running_output(state, values):
        sizes = values.astype(int)
        return RunningOutput(
            sizes[-1],
            RaggedResults(
                sizes,
                [np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes) + 1],
            ),
        )

    def fail_if_called(state):
        raise AssertionError("the result of a single row was asked for")

    rowwise_aggregate = TableAggregate(
        "n BIGINT",
        int,
        lambda _, values: int(values[-1]),
        lambda n: zip(range(1, n + 1)),
    )
    rowwise_aggregate = replace(rowwise_aggregate, merge=lambda left, right: right)
    dirty_tables.deliver(
        tmp_path / "in",
        "sensor_readings",
        [(n, "aab"[n % 3], 0, n * n % 5) for n in range(300)],
    )
    expected, actual = (
        track_aggregate(spark, str(tmp_path / "in"), str(tmp_path / name), aggregate)
        for name, aggregate in (
            ("a", rowwise_aggregate),
            (
                "b",
                replace(
                    rowwise_aggregate,
                    running=compute_running_output,
                    result=fail_if_called,
                ),
            ),
        )
    )
    assert_rows_equal(actual, expected)


def test_slice_size_is_capped_for_sequential_aggregates(spark):
    df = spark.range(16_000_000).selectExpr("id AS seq", "'hot' AS id")
    slices = plan_aggregate_slices(
        aggregates.longest_rise_length(), df, ["id"], ["seq"]
    )
    assert np.diff([0, *[seq for _, seq in slices.cuts], 16_000_000]).max() < 1_000_000
