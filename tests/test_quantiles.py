"""Test exact running percentiles against a sort-based reference, and check how the work is distributed."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillwork.operators import quantiles
from rillwork.operators.quantiles import (
    COPIES,
    QUANTILES,
    VALUE,
    build_slice_seed_inserts,
    compute_running_quantiles,
    compute_quantiles_over_time,
)
from rillwork.operators.scans import Scanner
from rillwork.plans.slices import SLICE, SlicePlan
from tests.comparing import assert_rows_equal, collect_rows

FRACTIONS = [0.0, 0.5, 0.93, 1.0]
CHANGES_SCHEMA = f"key STRING, place BIGINT, {VALUE} DOUBLE, {COPIES} INT"


def _percentile(values: list[float], fraction: float) -> float | None:
    if not values:
        return None
    sorted_values = np.sort(values).tolist()
    rank = (len(values) - 1) * fraction
    lower, upper = math.floor(rank), math.ceil(rank)
    low = sorted_values[lower]
    high = sorted_values[upper]
    return low if low == high else (upper - rank) * low + (rank - lower) * high


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    return session


def test_percentiles_match_reference_under_inserts_drift_and_retractions(session):
    rng, changes, expected = random.Random(2), [], []
    live_values = {"hot": [5.0, 5.0, -70.0], None: []}
    edge_cases = [math.nan, math.inf, -math.inf, 0.0, -0.0, 5e-324, -1e308, 5.0]
    initial_state_df = session.createDataFrame(
        [("hot", 0, 5.0, 2), ("hot", 0, -70.0, 1), (None, 0, None, 1)], CHANGES_SCHEMA
    )
    for position, key in enumerate(rng.choices(["hot"] * 19 + [None], k=3000)):
        for _ in range(rng.choice([1, 1, 2])):
            if live_values[key] and rng.random() < (0.2 if position < 1400 else 0.85):
                changes.append(
                    (
                        key,
                        position,
                        live_values[key].pop(rng.randrange(len(live_values[key]))),
                        -1,
                    )
                )
            elif rng.random() < 0.05:
                changes.append((key, position, None, 1))
            else:
                live_values[key].append(
                    rng.choice(edge_cases)
                    if rng.random() < 0.05
                    else rng.gauss(position / 100 - 5, 4)
                )
                changes.append((key, position, live_values[key][-1], 1))
        expected.append(
            (
                key,
                position,
                *[_percentile(live_values[key], fraction) for fraction in FRACTIONS],
            )
        )
    changes = session.createDataFrame(rng.sample(changes, len(changes)), CHANGES_SCHEMA)
    slice_plan = SlicePlan.plan(changes, ["key"], ["place"])
    assert slice_plan.most_per_key > 100 and any(
        row[0] == "hot" and row[2] is None for row in expected
    )
    result_rows = collect_rows(
        compute_running_quantiles(
            changes, slice_plan, FRACTIONS, initial_state_df.drop("place")
        )
    )
    actual = [
        (key, position, *(percentiles or [None] * len(FRACTIONS)))
        for key, position, percentiles in result_rows
    ]
    assert_rows_equal(actual, expected, tolerance=0)


def test_slice_seeds_summarize_preceding_values_in_few_rows(session):
    num_rows = 100_000
    df = session.range(num_rows).selectExpr(
        "'hot' AS key", "id", f"double(hash(id)) AS {VALUE}", f"1L AS {COPIES}"
    )
    slice_plan = SlicePlan.plan(df, ["key"], ["id"])
    seed_df = build_slice_seed_inserts(
        slice_plan.assign(df), slice_plan, [0.5], Scanner()
    )
    slice_stats_df = seed_df.groupBy(SLICE).agg(
        F.count("*").alias("rows"), F.sum(COPIES).alias("values")
    )
    max_row_count, max_value_count = slice_stats_df.agg(
        F.max("rows"), F.max("values")
    ).first()
    assert max_value_count > 0.99 * num_rows and max_row_count < num_rows / 20


def test_percentiles_handle_empty_input_and_reject_out_of_range_fractions(session):
    empty_df = session.createDataFrame([], CHANGES_SCHEMA)
    slice_plan = SlicePlan(("key",), ("place",))
    assert compute_running_quantiles(empty_df, slice_plan, [0.5]).collect() == []
    with pytest.raises(ValueError, match="from 0 to 1"):
        compute_running_quantiles(empty_df, slice_plan, [50])


def test_all_fractions_share_one_traversal_of_nonzero_weight_rows(monkeypatch):
    values = [float(i * i % 17) for i in range(30)]
    traversal_sizes = []
    original_codes_at = quantiles._codes_at
    monkeypatch.setattr(
        quantiles,
        "_codes_at",
        lambda *args: traversal_sizes.append(len(args[0])) or original_codes_at(*args),
    )
    columns = {
        VALUE: np.repeat(values, 2),
        COPIES: [1, 0] * 30,
        "_asks": [False, True] * 30,
    }
    batch = pa.record_batch(
        {"place": np.arange(60), "_place": np.arange(1, 61), **columns}
    )
    actual = pa.Table.from_batches(
        quantiles._append_quantiles(FRACTIONS, ["place"], [batch])
    )[QUANTILES].to_pylist()
    assert actual == [
        [_percentile(values[: n + 1], fraction) for fraction in FRACTIONS]
        for n in range(30)
    ]
    assert traversal_sizes == [30]
