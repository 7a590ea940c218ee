"""Tests that the task count scales with micro-batch size so that rows per task stay bounded."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from rillwork.jobs import statements as jobs
from rillwork.streaming.runner import ROWS_PER_TASK_CONFIG_KEY, MicroBatch
from tests.dirty_tables import START_S, deliver

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
READINGS = [(seq, "a", START_S + seq, float(seq * seq % 101)) for seq in range(240)]


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_CONFIG_KEY, "20")
    return session


@pytest.fixture
def partitions(monkeypatch) -> list[str]:
    """Record the number of shuffle partitions used for each output write."""
    partition_counts = []
    original_append = MicroBatch.append

    def record_and_append(batch, table, df):
        batch.later(
            lambda: partition_counts.append(
                df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
            )
        )
        original_append(batch, table, df)

    monkeypatch.setattr(MicroBatch, "append", record_and_append)
    return partition_counts


def test_large_batch_increases_shuffle_partitions_for_medians(
    session, partitions, tmp_path
):
    deliver(tmp_path / "in", "sensor_readings", READINGS)
    statement = "SELECT id, count(*) AS n, median(temperature) AS middle FROM readings GROUP BY id"
    changelog_df = jobs.track_sql_groups(
        session, str(tmp_path / "in"), str(tmp_path / "out"), statement
    )
    expected = [
        statistics.median(row[3] for row in READINGS[: n + 1])
        for n in range(len(READINGS))
    ]
    assert [
        row.middle for row in changelog_df.filter("is_add").orderBy("seq").collect()
    ] == expected
    assert partitions == ["12"] and session.conf.get(SHUFFLE_PARTITIONS_KEY) == "8"


def test_large_batch_increases_shuffle_partitions_for_window_frames(
    session, partitions, tmp_path
):
    deliver(tmp_path / "in", "sensor_readings", READINGS)
    statement = """SELECT seq, max(temperature) OVER (PARTITION BY id ORDER BY ts RANGE INTERVAL 5 SECONDS PRECEDING)
        AS high FROM readings"""
    result_df = jobs.run_sql_frames(
        session,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        statement,
        end_of_input=True,
    )
    expected = [
        max(row[3] for row in READINGS[max(n - 5, 0) : n + 1])
        for n in range(len(READINGS))
    ]
    assert [row.high for row in result_df.orderBy("seq").collect()] == expected
    assert partitions == ["12", "8"]


@pytest.mark.parametrize(
    "setting, value",
    [
        ("advisoryPartitionSizeInBytes", "64MB"),
        ("coalescePartitions.initialPartitionNum", "2"),
    ],
)
def test_rows_per_task_stay_bounded_when_aqe_favors_large_partitions(
    session, tmp_path, setting, value
):
    coalesce_by_size_conf = {
        "coalescePartitions.parallelismFirst": "false",
        "coalescePartitions.minPartitionSize": "1",
    }
    for conf_key, conf_value in (coalesce_by_size_conf | {setting: value}).items():
        session.conf.set(f"spark.sql.adaptive.{conf_key}", conf_value)
    readings = [(seq, f"sensor_{seq // 2}", *rest) for seq, _, *rest in READINGS]
    deliver(tmp_path / "in", "sensor_readings", readings)
    statement = """SELECT seq, max(temperature) OVER (PARTITION BY id ORDER BY ts RANGE INTERVAL 5 SECONDS PRECEDING)
        AS high FROM readings"""
    result_df = jobs.run_sql_frames(
        session,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        statement,
        end_of_input=True,
    )
    expected = [
        max(row[3] for row in readings[n - n % 2 : n + 1]) for n in range(len(readings))
    ]
    assert [row.high for row in result_df.orderBy("seq").collect()] == expected
    assert (
        max(
            row["count"]
            for row in result_df.groupBy(F.input_file_name()).count().collect()
        )
        <= 40
    )
    assert session.conf.get(f"spark.sql.adaptive.{setting}") == value
