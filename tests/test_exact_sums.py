"""Test sums, means and variances of doubles against exact rational arithmetic, at bit-level precision."""

from __future__ import annotations

import math
import random
import statistics
import sys
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillwork.functions import limbs
from rillwork.functions.exact import ExactSum
from rillwork.jobs.readings import track_aggregate
from rillwork.jobs.sensor_streams import track_means
from rillwork.jobs.statements import track_sql_groups
from rillwork.operators.aggregates import mean
from rillwork.operators.scans import Scanner, TotalsScan
from rillwork.plans.slices import MIN_ROWS_SETTING
from tests.comparing import collect_rows
from tests.dirty_tables import split_into_parts
from tests.streams import run_with_simulated_crash

FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)
EXTREME_FLOATS = [
    sys.float_info.max,
    -sys.float_info.max,
    sys.float_info.min,
    5e-324,
    0.0,
    -0.0,
    2.0**63,
    2.0**73 - 2**20,
]


def _is_correctly_rounded(actual: float, exact: Fraction) -> bool:
    """Check that ``actual`` is the nearest double. Subnormal results are rounded twice and may be off by one ULP."""
    return (
        actual == float(exact)
        or abs(actual) < sys.float_info.min
        and abs(Fraction(actual) - exact) < 5e-324
    )


@given(
    st.lists(FINITE_FLOATS, max_size=6),
    st.lists(FINITE_FLOATS | st.sampled_from([0.1, 0.2, 20.1, 20.3]), min_size=1),
)
def test_running_mean_is_correctly_rounded(prior_values, values):
    aggregate = mean()
    steps = aggregate.running(
        aggregate.add(aggregate.empty(), np.array(prior_values)), np.array(values)
    )
    totals = list(enumerate(accumulate(map(Fraction, prior_values + values)), start=1))[
        len(prior_values) :
    ]
    assert all(
        _is_correctly_rounded(actual, total / count)
        for actual, (count, total) in zip(steps.results[0], totals)
    )
    assert aggregate.result(steps.state) == (float(totals[-1][1] / totals[-1][0]),)


@given(
    st.lists(st.integers(-(2**62), 2**62), min_size=1, max_size=8),
    st.integers(1, 2**43 - 1),
)
def test_limb_division_is_exact_for_trillions_of_rows(limb_totals, count):
    exact = sum(
        Fraction(total) * Fraction(2) ** (limbs.BITS * (index - 3))
        for index, total in enumerate(limb_totals)
    )
    assert limbs.quotients(np.array(limb_totals)[:, None], -3, np.array([count]))[
        0
    ] == float(exact / count)


def test_mean_does_not_allocate_python_objects_per_row():
    aggregate, values, peak_blocks = (
        mean(),
        np.random.default_rng(0).normal(20, 5, 50_000),
        0,
    )

    def record_peak_blocks(*_):
        nonlocal peak_blocks
        peak_blocks = max(peak_blocks, sys.getallocatedblocks())

    baseline_blocks = sys.getallocatedblocks()
    sys.setprofile(record_peak_blocks)
    try:
        aggregate.running(aggregate.empty(), values)
    finally:
        sys.setprofile(None)
    assert peak_blocks - baseline_blocks < 1000


def test_spark_sum_is_exact_across_magnitudes(spark):
    rng = random.Random(0)
    groups = [[value] * 3 for value in EXTREME_FLOATS] + [
        [1e300, 1.0, -1e300],
        [0.1] * 10,
        [1e9 + 0.1, 1e9 + 0.2, 1e9 + 0.3],
    ]
    groups += [
        [rng.uniform(-1, 1) * 10.0 ** rng.randint(-12, 12) for _ in range(9)]
        for _ in range(60)
    ]
    rows = [
        (group_id, value)
        for group_id, group in enumerate(groups)
        for value in [*group, None, math.nan, -math.inf]
    ]
    rows = spark.createDataFrame(rng.sample(rows, len(rows)), "number INT, x DOUBLE")
    exact_sum = ExactSum("x", tuple(Scanner().bins(rows, {"x": "x"})["x"]))
    parts_df = rows.withColumn("n", F.expr("if(abs(x) < double('inf'), 1L, 0L)"))
    for part_exprs in (exact_sum.parts("x"), exact_sum.square_parts()):
        parts_df = parts_df.withColumns(
            {column: F.expr(expr) for column, expr in part_exprs.items()}
        )
    totals_df = (
        TotalsScan(exact_sum, exact_sum.squares, n=F.sum)
        .summarise(parts_df, ["number"], ())
        .orderBy("number")
    )
    n = F.col("n")
    result_cols = [
        exact_sum.nearest_quotient(n),
        exact_sum.nearest_spread(n, 1, True),
        F.expr(exact_sum.mean_sql("n")),
    ]
    for group, (exact_mean, stddev, jvm_mean) in zip(
        groups, totals_df.select(*result_cols).collect()
    ):
        assert exact_mean == statistics.mean(group)
        assert abs(stddev - statistics.stdev(group)) <= math.ulp(stddev) * (
            len(set(group)) > 1
        )
        assert abs(jvm_mean - exact_mean) <= 2 * math.ulp(exact_mean) * (
            len(set(group)) > 1
        )


_SCALED_SQL = "SELECT id, avg(temperature / 1e6) AS mean, stddev_pop(temperature) AS spread FROM readings GROUP BY id"
JOBS = {
    "statement": partial(track_sql_groups, statement=_SCALED_SQL),
    "aggregate": partial(track_aggregate, aggregate=mean()),
    "lines": partial(track_means, input_format="parquet"),
}


@pytest.mark.parametrize("layout", ["uncut", "cut in three batches"])
@pytest.mark.parametrize("job", JOBS)
def test_many_identical_values_emit_one_change_per_key(
    request, side_by_side, tmp_path, job, layout
):
    def check(session, job, layout):
        session.conf.set(MIN_ROWS_SETTING, 10**9 if layout == "uncut" else 1000)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
        values = [1234567890123.1] * 100_000 + [35.8, 1.7e308, -3.3e-200] * 3000
        if job == "lines":
            table = "sensor_lines"
            rows = [(n, "file", f"{value},0,{value}") for n, value in enumerate(values)]
        else:
            table = "sensor_readings"
            rows = [(n, str(value), 0, value) for n, value in enumerate(values)]
        batches = [rows] if layout == "uncut" else split_into_parts(rows)
        changes = collect_rows(
            run_with_simulated_crash(
                partial(JOBS[job], session), tmp_path / job / layout, table, batches
            )
        )
        expected = {
            value: (value / 1e6, 0.0) if job == "statement" else (value,)
            for value in values
        }
        assert sorted(row[2:] for row in changes) == sorted(
            (True, str(value), *row) for value, row in expected.items()
        )

    side_by_side(request.node, check)
