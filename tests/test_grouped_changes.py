"""Test changelogs of GROUP BY statements against Spark's batch result on every prefix of the stream."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import partial

import pytest

from rillwork.jobs.statements import run_sql, run_sql_on_table
from rillwork.operators.extremes import compute_running_extremes
from rillwork.plans.slices import MIN_ROWS_SETTING, SlicePlan
from rillwork.sources.tables import READINGS_SCHEMA
from tests.comparing import assert_rows_equal, collect_rows
from tests.dirty_tables import split_into_parts
from tests.streams import run_with_simulated_crash


def _make_readings() -> list[tuple]:
    rng = random.Random(0)
    base_values = [None, -0.0, 0.0, 20.1, 20.2, 20.3, 35.0, 1 / 3, -7e5]
    rows = [("hot", 3, 35.0), ("hot", 4, 20.0)]
    for sensor in rng.choices(
        ["hot", "hot", "hot", "a b", "b", "", None, "broken"], k=150
    ):
        non_finite_values = [math.nan, math.inf, -math.inf] * (sensor == "broken")
        rows.append(
            (
                sensor,
                rng.choice([None, *range(12)]),
                rng.choice(base_values + non_finite_values),
            )
        )
    return [(3 * index, *row) for index, row in enumerate(rows)]


ROWS = _make_readings()

# Only the last statement of each chain is compared. ``{upto}`` marks where the per-prefix query adds a grouping key.
STATEMENTS = {
    "distinct and spreads": [
        """SELECT {upto} id, count(DISTINCT epoch_s) AS times, count(DISTINCT epoch_s, temperature) AS pairs,
            count(temperature) AS n, stddev(temperature) AS deviation, var_pop(temperature) AS variance,
            var_samp(DISTINCT epoch_s) AS of_times, avg(DISTINCT temperature) FILTER (WHERE seq % 2 = 0) AS mean
        FROM readings GROUP BY {upto} id"""
    ],
    "other aggregates": [
        """SELECT {upto} epoch_s % 2 AS parity, count_if(temperature > 20) AS warm, bool_and(id > 'a') AS all_named,
            max_by(id, seq) AS newest, bit_or(seq) AS bits, avg(decimal(seq) / 7) AS mean,
            sum(DISTINCT epoch_s) AS times
        FROM readings GROUP BY {upto} parity"""
    ],
    "measures of two values": [
        """SELECT {upto} id, regr_count(temperature, epoch_s) AS n, covar_samp(temperature, epoch_s) AS covariance,
            regr_slope(temperature, epoch_s) AS slope, regr_intercept(temperature, epoch_s) AS intercept
        FROM readings WHERE abs(temperature) IS DISTINCT FROM double('inf') AND temperature IS DISTINCT FROM -7e5
        GROUP BY {upto} id"""
    ],
    "a covariance through deletes": [
        "SELECT {upto} id, count(*) AS n, max(seq) AS newest FROM readings GROUP BY ALL",
        "SELECT {upto} n % 2 AS parity, covar_pop(n, newest) AS covariance FROM step1 GROUP BY ALL",
    ],
    "percentiles": [
        """SELECT {upto} id, median(temperature) AS middle, percentile(temperature, 0.9) AS high, max(epoch_s) AS last,
            percentile(seq, array(1, 0.25)) FILTER (WHERE epoch_s > 5) AS places
        FROM readings GROUP BY {upto} id"""
    ],
    "percentiles through deletes": [
        "SELECT {upto} id, epoch_s, count(*) AS n, max(temperature) AS high FROM readings GROUP BY ALL",
        "SELECT {upto} n, percentile_cont(0.3) WITHIN GROUP (ORDER BY high) AS usual FROM step1 GROUP BY ALL",
    ],
    "no groups": [
        "SELECT {upto} count(DISTINCT id) AS sensors, min(temperature) AS low FROM readings GROUP BY ALL"
    ],
    "no aggregates": [
        "SELECT {upto} temperature FROM readings GROUP BY {upto} temperature"
    ],
    "aliases that shadow columns": [
        """SELECT {upto} length(id) AS id, max(temperature) AS temperature, sum(epoch_s) AS epoch_s
        FROM readings GROUP BY {upto} length(id) HAVING temperature > 30 AND epoch_s % 3 != 0 AND min(seq) < 100"""
    ],
    "lateral and stored joins": [
        """SELECT {upto} letter, max(kind) AS kind, count(*) AS n, count(DISTINCT id) AS sensors
        FROM readings LEFT JOIN (VALUES (1, 'one'), (2, 'two'), (2, 'second')) AS kinds(epoch_s, kind) USING (epoch_s),
            LATERAL explode(split(id || id, '')) AS letters(letter)
        GROUP BY {upto} letter"""
    ],
    "through deletes": [
        "SELECT {upto} id, epoch_s, count(*) AS n, max(temperature) AS high FROM readings GROUP BY ALL",
        """SELECT {upto} n % 3 AS rest, count(*) AS members, min(high) AS low, max(id) AS last_id, sum(high) AS total,
            count(DISTINCT id) AS sensors, stddev(epoch_s) AS deviation
        FROM step1 GROUP BY ALL HAVING members != 4""",
    ],
    "a chain of four": [
        "SELECT {upto} id, count(*) AS n FROM readings GROUP BY ALL",
        "SELECT {upto} n div 4 AS band FROM step1 WHERE id IS DISTINCT FROM 'b'",
        "SELECT {upto} band, count(*) AS sensors FROM step2 GROUP BY ALL",
        "SELECT {upto} max(sensors) AS fullest, count(*) AS bands FROM step3 GROUP BY ALL",
    ],
}


def _batch_results_by_prefix(session, statements: list[str]) -> dict[int, list[tuple]]:
    prefix_rows = [
        (last_row[0], *row)
        for index, last_row in enumerate(ROWS)
        for row in ROWS[: index + 1]
    ]
    session.createDataFrame(
        prefix_rows, f"upto BIGINT, {READINGS_SCHEMA}"
    ).createOrReplaceTempView("readings")
    for step, statement in enumerate(statements, start=1):
        (
            result_df := session.sql(statement.format(upto="upto,"))
        ).createOrReplaceTempView(f"step{step}")
    results_by_prefix = defaultdict(list)
    for last_seq, *row in collect_rows(result_df):
        results_by_prefix[last_seq].append(row)
    return results_by_prefix


def _run_changelog(
    session, work_dir, statements: list[str], batches: list[list[tuple]]
) -> list[tuple]:
    named_statements = {
        f"step{step}": statement.format(upto="")
        for step, statement in enumerate(statements, start=1)
    }
    job = partial(
        run_sql_on_table,
        session,
        name="readings",
        order="seq",
        statements=named_statements,
    )
    changes_df = run_with_simulated_crash(job, work_dir, "sensor_readings", batches)[
        f"step{len(statements)}"
    ]
    return sorted(collect_rows(changes_df), key=lambda change: change[:2])


@pytest.mark.parametrize("name", STATEMENTS)
def test_every_prefix_matches_batch_result_regardless_of_slicing_and_batching(
    request, side_by_side, tmp_path, name
):
    def check(session, name):
        session.conf.set("spark.sql.shuffle.partitions", 2)
        changes = _run_changelog(
            session, tmp_path / name / "cut", STATEMENTS[name], split_into_parts(ROWS)
        )
        session.conf.set(MIN_ROWS_SETTING, 10**6)
        assert repr(
            _run_changelog(session, tmp_path / name / "uncut", STATEMENTS[name], [ROWS])
        ) == repr(changes)

        expected, live_counts, rows_by_repr = (
            _batch_results_by_prefix(session, STATEMENTS[name]),
            Counter(),
            {},
        )
        for seq, *_ in ROWS:
            emitted = [change for change in changes if change[0] == seq]
            assert [row[1:3] for row in emitted] == list(
                enumerate(sorted(row[2] for row in emitted), start=1)
            )
            inserted, deleted = (
                Counter(repr(row[3:]) for row in emitted if row[2] is is_add)
                for is_add in (True, False)
            )
            assert deleted <= live_counts and not deleted & inserted
            live_counts, rows_by_repr = (
                live_counts - deleted + inserted,
                rows_by_repr | {repr(row[3:]): row[3:] for row in emitted},
            )
            assert_rows_equal(
                [rows_by_repr[row_repr] for row_repr in live_counts.elements()],
                expected[seq],
            )

    side_by_side(request.node, check)


def test_having_resolves_alias_shadowing_a_column_in_per_batch_mode(spark, tmp_path):
    statement = "SELECT id, max(temperature) AS temperature FROM readings GROUP BY id HAVING temperature > 30"
    batches = [[(1, "a", 0, 35.0)], [(2, "a", 0, 20.0)], [(3, "a", 0, 36.0)]]
    changes_df = run_with_simulated_crash(
        partial(run_sql, spark, statement=statement),
        tmp_path,
        "sensor_readings",
        batches,
    )
    assert_rows_equal(
        changes_df,
        [(2, True, "a", 35.0, 0), (1, False, "a", 35.0, 2), (2, True, "a", 36.0, 2)],
    )


@pytest.mark.parametrize("highest", [True, False])
def test_running_extremes_match_replay(spark, highest):
    rng, changes, expected = random.Random(1), [], []
    live_values = {"hot": [5, 5, 70], "cold": []}
    initial_state = [("hot", 5, 2), ("hot", 70, 1), ("cold", None, 1)]
    initial_state = spark.createDataFrame(
        initial_state, "key STRING, value INT, copies INT"
    )
    for position, key in enumerate(rng.choices(["hot"] * 9 + ["cold"], k=1500)):
        if live_values[key] and rng.random() < (0.3 if position % 500 < 200 else 0.7):
            changes.append(
                (
                    key,
                    position,
                    live_values[key].pop(rng.randrange(len(live_values[key]))),
                    -1,
                )
            )
        else:
            live_values[key].append(rng.randrange(100))
            changes.append((key, position, live_values[key][-1], 1))
        expected.append(
            (key, position, (max if highest else min)(live_values[key], default=None))
        )
    changes = spark.createDataFrame(
        changes, "key STRING, place BIGINT, value INT, copies INT"
    )
    slice_plan = SlicePlan.plan(changes, ["key"], ["place"])
    assert slice_plan.most_per_key > 30
    assert_rows_equal(
        compute_running_extremes(
            changes, slice_plan, "value", "copies", highest, initial_state
        ),
        expected,
    )
