"""Test covariance, correlation and linear regression against exact arithmetic, and against Spark for windows and frames."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from functools import partial

import numpy as np
import pytest

from rillwork.functions import limbs
from rillwork.jobs.statements import run_sql_frames, run_sql_windows, track_sql_groups
from rillwork.sources.tables import READINGS_SCHEMA
from tests.comparing import assert_rows_equal, collect_rows
from tests.dirty_tables import split_into_parts
from tests.streams import run_with_simulated_crash

EPOCH = 1_778_457_600


def _exact_bivariate_stats(points: list[tuple[float, float]]) -> list[float | None]:
    n, (ys, xs) = len(points), zip(*[map(Fraction, point) for point in points])
    mean_y, mean_x = sum(ys) / n, sum(xs) / n
    sxy = sum((y - mean_y) * (x - mean_x) for y, x in zip(ys, xs))
    syy = sum((y - mean_y) ** 2 for y in ys)
    sxx = sum((x - mean_x) ** 2 for x in xs)
    return [
        float(sxy / n),
        float(sxy / (n - 1)) if n > 1 else None,
        math.copysign(math.sqrt(sxy**2 / syy / sxx), sxy) if syy and sxx else None,
        float(sxy / sxx) if sxx else None,
        float(mean_y - sxy / sxx * mean_x) if sxx else None,
    ]


def test_collinear_readings_emit_no_slope_updates_as_magnitude_grows(spark, tmp_path):
    steps = [*range(40), *range(10**7, 10**7 + 40), *range(10**13, 10**13 + 40)]
    rows = [(seq, "hot", 7 + 3 * step, 0.5 - step) for seq, step in enumerate(steps)]
    statement = (
        "SELECT id, regr_slope(temperature, epoch_s) AS slope FROM readings GROUP BY id"
    )
    job = partial(track_sql_groups, spark, statement=statement)
    changes_df = run_with_simulated_crash(
        job, tmp_path, "sensor_readings", [rows[:40], rows[40:80], rows[80:]]
    )
    assert_rows_equal(
        changes_df,
        [
            (0, 1, True, "hot", None),
            (1, 1, False, "hot", None),
            (1, 2, True, "hot", -1 / 3),
        ],
        0,
    )


_OVER_SQL_TEMPLATE = "SELECT seq, covar_samp(temperature, seq) OVER (PARTITION BY id ORDER BY ts RANGE {} PRECEDING) c FROM readings"
EVENT_TIME_STATEMENTS = {
    "window": "SELECT id, window.end, covar_pop(temperature, seq) c FROM readings GROUP BY id, window(ts, '1 minute')",
    "panes": _OVER_SQL_TEMPLATE.format("INTERVAL 20 SECONDS"),
    "since the start": _OVER_SQL_TEMPLATE.format("UNBOUNDED"),
}


@pytest.mark.parametrize("name", EVENT_TIME_STATEMENTS)
def test_windows_and_frames_match_batch_query(request, side_by_side, tmp_path, name):
    def check(session, name):
        session.conf.set("spark.sql.shuffle.partitions", 2)
        rng = random.Random(1)
        rows = [
            (
                n,
                rng.choice("aaab"),
                EPOCH + n // 2,
                rng.choice([None, 20.1, -3.5, 35.0]),
            )
            for n in range(200)
        ]
        job = partial(
            run_sql_windows if name == "window" else run_sql_frames,
            session,
            statement=EVENT_TIME_STATEMENTS[name],
        )
        actual = collect_rows(
            run_with_simulated_crash(
                job,
                tmp_path / name,
                "sensor_readings",
                split_into_parts(rows),
                end_of_input=True,
            )
        )
        batch_df = session.createDataFrame(rows, READINGS_SCHEMA).selectExpr(
            "*", "timestamp_seconds(epoch_s) AS ts"
        )
        batch_df.createOrReplaceTempView("readings")
        assert_rows_equal(actual, session.sql(EVENT_TIME_STATEMENTS[name]))

    side_by_side(request.node, check)


def test_long_division_is_used_only_when_rounding_is_ambiguous(monkeypatch):
    rng = np.random.default_rng(0)
    fallback_counts = []
    original_long_ratios = limbs._long_ratios
    sxy, sxx, syy = rng.integers(-(2**40), 2**40, (6, 5000)), *rng.integers(
        1, 2**40, (2, 6, 5000)
    )
    monkeypatch.setattr(
        limbs,
        "_long_ratios",
        lambda *args: fallback_counts.append(args[0].shape[1])
        or original_long_ratios(*args),
    )
    sxy_ints, sxx_ints, syy_ints = (
        [
            sum(limb << limbs.BITS * index for index, limb in enumerate(number))
            for number in matrix.T.tolist()
        ]
        for matrix in (sxy, sxx, syy)
    )
    assert limbs.divide_limbs(sxy, sxx, 1).tolist() == [
        (num << limbs.BITS) / denom for num, denom in zip(sxy_ints, sxx_ints)
    ]
    expected_cosines = [
        math.copysign(math.sqrt(x * x / (y * z)), x)
        for x, y, z in zip(sxy_ints, sxx_ints, syy_ints)
    ]
    assert limbs.cosine_similarities(sxy, sxx, syy).tolist() == expected_cosines
    assert (
        sum(fallback_counts) < 500
        or np.finfo(np.longdouble).eps == np.finfo(np.float64).eps
    )
