"""Test that a distinct count over an insert-only stream shuffles only the first occurrence of each value."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from functools import partial, reduce
from operator import xor

import pytest

from rillwork.jobs.statements import track_sql_groups
from rillwork.streaming.runner import ROWS_PER_TASK_CONFIG_KEY, MicroBatch, Pace
from tests.comparing import assert_rows_equal
from tests.dirty_tables import deliver, split_into_parts
from tests.streams import run_with_simulated_crash


def _edge_case_readings() -> list[tuple]:
    """Generate synthetic readings with nulls in every column but seq, one hot key, and every reading duplicated."""
    rng = random.Random(0)
    sensors = [None, "", "a", "a", "A", *"bcdefgh"]
    rows = [
        (
            rng.choice(sensors),
            rng.choice([None, 1, 1, 1, 2]),
            rng.choice([None, 0.1, 20.5]),
        )
        for _ in range(80)
    ]
    rows += [(None, 3, None)]
    return [
        (2 * index + offset, *row)
        for index, row in enumerate(rows)
        for offset in (0, 1)
    ]


def _non_null_values(rows: list[tuple], column_index: int) -> list:
    return [row[column_index] for row in rows if row[column_index] is not None]


def _aggregate_or_none(agg_func, values):
    return agg_func(values) if values else None


AGGREGATES = {
    "count(DISTINCT id)": lambda rows: len(set(_non_null_values(rows, 1))),
    "sum(DISTINCT length(id))": lambda rows: _aggregate_or_none(
        sum, set(map(len, _non_null_values(rows, 1)))
    ),
    "bit_xor(length(id))": lambda rows: _aggregate_or_none(
        partial(reduce, xor), list(map(len, _non_null_values(rows, 1)))
    ),
    "first(temperature)": lambda rows: rows[0][3],
    "sum(temperature)": lambda rows: _aggregate_or_none(
        math.fsum, _non_null_values(rows, 3)
    ),
    "sum(DISTINCT temperature)": lambda rows: _aggregate_or_none(
        math.fsum, set(_non_null_values(rows, 3))
    ),
}


@pytest.mark.parametrize(
    "used", [1, 4, 6], ids=["alone", "beside others", "beside exact sums"]
)
def test_edge_case_rows_across_slices_and_batches(
    request, side_by_side, tmp_path, used
):
    def check(session, used):
        readings = _edge_case_readings()
        agg_exprs = list(AGGREGATES)[:used]
        expected = []
        rows_by_group, results = defaultdict(list), {}
        for row in readings:
            rows_by_group[group := row[2]].append(row)
            previous, results[group] = results.get(group), [
                AGGREGATES[expr](rows_by_group[group]) for expr in agg_exprs
            ]
            emitted = (
                []
                if previous == results[group]
                else [(False, previous)] * (previous is not None)
                + [(True, results[group])]
            )
            expected += [
                (row[0], step, is_add, group, *values)
                for step, (is_add, values) in enumerate(emitted, start=1)
            ]
        select_list = ", ".join(
            f"{expr} AS value{index}" for index, expr in enumerate(agg_exprs)
        )
        job = partial(
            track_sql_groups,
            session,
            statement=f"SELECT epoch_s, {select_list} FROM readings GROUP BY epoch_s",
        )
        first_batch, second_batch = split_into_parts(readings, 2)
        changes_df = run_with_simulated_crash(
            job,
            tmp_path / str(used),
            "sensor_readings",
            [first_batch, [], second_batch],
        )
        assert_rows_equal(changes_df, expected, tolerance=0)

    side_by_side(request.node, check)


def test_only_new_values_are_materialized(spark, monkeypatch, tmp_path):
    row_counts = []
    original_settle = MicroBatch.settle

    def settle_spy(batch, df):
        row_counts.append((materialized_df := original_settle(batch, df)).count())
        return materialized_df

    monkeypatch.setattr(MicroBatch, "settle", settle_spy)
    deliver(
        tmp_path / "in",
        "sensor_readings",
        [(seq, "abc"[seq % 3], 0, 20.0) for seq in range(600)],
    )
    statement = "SELECT count(DISTINCT id) AS sensors FROM readings"
    changes_df = track_sql_groups(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), statement
    )
    assert_rows_equal(
        changes_df.filter("is_add").select("seq", "sensors"), [(0, 1), (1, 2), (2, 3)]
    )
    assert row_counts == [3]


def test_shuffle_partitions_are_sized_for_batch_of_all_new_values(
    spark, monkeypatch, tmp_path
):
    session = spark.newSession()
    partition_counts = []
    original_append = MicroBatch.append
    session.conf.set(ROWS_PER_TASK_CONFIG_KEY, "20")

    def append_spy(batch, table, df):
        partition_counts.append(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        original_append(batch, table, df)

    monkeypatch.setattr(MicroBatch, "append", append_spy)
    deliver(
        tmp_path / "in",
        "sensor_readings",
        [(seq, f"sensor_{seq}", 0, 20.0) for seq in range(200)],
    )
    deliver(tmp_path / "in", "sensor_readings", [(200, "sensor_0", 0, 20.0)])
    statement = "SELECT count(DISTINCT id) AS sensors FROM readings"
    changes_df = track_sql_groups(
        session,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        statement,
        Pace(files_per_batch=1),
    )
    assert_rows_equal(
        changes_df.filter("is_add").select("seq", "sensors"),
        [(seq, seq + 1) for seq in range(200)],
    )
    assert partition_counts == ["20", "8"]
