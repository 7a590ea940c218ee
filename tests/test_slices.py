"""Tests that skewed keys are split into slices and that results do not depend on the slice boundaries."""

from __future__ import annotations

import bisect
import random

import pytest
from pyspark.sql import functions as F

from rillwork.operators import aggregates, changelog, folds, frames, replay
from rillwork.operators.forecasting import with_lag_features
from rillwork.operators.ranking import top_k
from rillwork.plans.search import look_up
from rillwork.plans.slices import MIN_ROWS_SETTING, SLICE, SlicePlan
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which one hot key holds a third of the rows, all with the same time."""
    return spark.range(120_000).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, -1, id % 5000) AS key",
        "if(id % 3 = 0, 7, id div 9) AS time",
    )


@pytest.mark.parametrize(
    ("keys", "order"), [(["key"], ["seq"]), (["key"], ["time", "seq"]), ([], ["seq"])]
)
def test_slice_sizes_are_bounded_under_skew(skewed, keys, order):
    slice_plan = SlicePlan.plan(skewed, keys, order)
    sizes_df = slice_plan.assign(skewed).groupBy(*slice_plan.groups).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 2 * 120_000 / 64
    assert len(slice_plan.cuts) <= 80
    assert not keys or sizes_df.filter(f"key != -1 AND {SLICE} != 0").isEmpty()


def test_small_tables_are_not_sliced(spark):
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, "1000")
    assert SlicePlan.plan(session.range(1000), [], ["id"]).cuts == ()


def test_rejects_non_integer_order_columns(spark):
    with pytest.raises(TypeError, match="unix_micros"):
        SlicePlan.plan(
            spark.range(1).selectExpr("timestamp_seconds(id) AS ts"), [], ["ts"]
        )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 5000])
def test_look_up_matches_bisect_right(spark, size):
    rng = random.Random(size)
    bounds = sorted(
        {(rng.randrange(60), rng.randrange(-2000, 2000)) for _ in range(size)}
    )
    probes = bounds[:200] + [
        (rng.randrange(-1, 61), rng.randrange(-2000, 2000)) for _ in range(200)
    ]
    result_df = look_up(
        spark.createDataFrame(probes, "a BIGINT, b BIGINT"),
        "found",
        ["a", "b"],
        bounds,
        "bigint",
    )
    assert_rows_equal(
        result_df.filter("found >= 0"),
        [(*probe, bisect.bisect_right(bounds, probe)) for probe in probes],
    )


def _running_results(df, plan, aggregate):
    return folds.compute_running_results(df, plan, ["value"], aggregate).drop(
        folds.STATE
    )


OPERATORS = {
    "running sum": lambda df, plan: changelog.running_sum(df, plan, "value"),
    "max": lambda df, plan: changelog.max_changelog(df, plan, "value", "high"),
    "mean": lambda df, plan: changelog.mean_changelog(df, plan, "value", "mean"),
    "top two": lambda df, plan: changelog.top_two_changelog(df, plan, "value", "top"),
    "minimal top two": lambda df, plan: changelog.top_two_changelog(
        df, plan, "value", "top", minimal=True
    ),
    "frame of rows": lambda df, plan: frames.moving_mean_by_rows(df, plan, "value", 9),
    "frame of time": lambda df, plan: frames.moving_mean_by_time(df, plan, "value", 2),
    "cumulative": lambda df, plan: frames.cumulative_mean(df, plan, "value"),
    "effects": replay.with_effects,
    "copies": replay.live_copies,
    "history": lambda df, plan: with_lag_features(df, plan, "value", 4),
    "reduce": lambda df, plan: folds.running_reduce(df, plan, "value", max),
    "aggregate steps": lambda df, plan: _running_results(
        df, plan, aggregates.highest(3)
    ),
    "mean steps": lambda df, plan: _running_results(df, plan, aggregates.mean()),
    "rise steps": lambda df, plan: _running_results(
        df, plan, aggregates.longest_rise_length()
    ),
    "any frame of rows": lambda df, plan: frames.aggregate_over_rows(
        df, plan, 10, {"seen": "collect_list(seq)"}
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_sliced_results_exactly_match_unsliced(request, side_by_side, name):
    """Cover single-row slices, empty slices and multiple boundaries among rows with the same time."""

    def check(session, name):
        rng = random.Random(0)
        data = [
            (
                rng.choice(["hot", "hot", "hot", None]),
                seq // 12 * 15 + seq % 2,
                10 * seq,
                rng.randint(-40, 40) / 10,
                rng.random() < 0.5,
            )
            for seq in range(90)
        ]
        df = session.createDataFrame(
            data, "key STRING, time BIGINT, seq BIGINT, value DOUBLE, is_add BOOLEAN"
        )
        key_hashes = [
            row[0] for row in df.select(F.xxhash64("key")).distinct().collect()
        ]
        bounds = [
            (-5, 0),
            (15, 140),
            (15, 160),
            (15, 161),
            (15, 162),
            (15, 200),
            (16, 0),
            (46, 410),
            (60, 0),
            (999, 0),
        ]
        plan = SlicePlan(
            ("key",),
            ("time", "seq"),
            tuple(sorted((key, *bound) for key in key_hashes for bound in bounds)),
        )
        assert_rows_equal(
            OPERATORS[name](df, plan),
            OPERATORS[name](df, SlicePlan(plan.keys, plan.order)),
            tolerance=0,
        )

    side_by_side(request.node, check)


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_handles_small_and_large_k(spark, k):
    rows = [(None if n % 7 == 0 else "hot", n * 7919 % 9001, n) for n in range(9000)]
    df = spark.createDataFrame(rows, "key STRING, value INT, n INT").repartition(3)
    expected = [
        (*row, rank)
        for key in (None, "hot")
        for rank, row in enumerate(
            sorted(row for row in rows if row[0] == key)[:k], start=1
        )
    ]
    assert_rows_equal(top_k(df, ["key"], ["value", "n"], k), expected)
