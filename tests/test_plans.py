"""Tests for the physical plan properties that the design relies on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.streaming import StreamingQuery

from rillwork.jobs.readings import track_maxima
from rillwork.jobs.windows import (
    stream_cumulative_mean,
    stream_mean_by_rows,
    stream_mean_by_time,
)
from rillwork.jobs.words import count_words_running
from rillwork.queries import (
    aggregates,
    backfills,
    basics,
    frames,
    readings,
    topics,
    user_functions,
    windows,
    words,
)
from rillwork.sources.lines import assign_line_ids, read_lines
from tests import dirty_tables
from tests.streams import add_text_file

NATIVE_QUERIES = [
    aggregates.running_totals,
    aggregates.top_two,
    aggregates.minimal_top_two_changes,
    backfills.top_two_history,
    frames.minute_means,
    frames.means_up_to_time,
    frames.sensor_silences,
    readings.id_tokens,
    user_functions.registered_pieces,
    user_functions.registered_hash,
    windows.losses_per_delay,
    words.line_pieces,
]


def _get_executed_plan(query, spark, data_dir) -> str:
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return query(session, str(data_dir))._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udfs_or_cross_joins(spark, dirty_dir, query):
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop",
        _get_executed_plan(query, spark, dirty_dir),
    )


def test_predicate_pushdown_and_column_pruning(spark, dirty_dir):
    assert "EqualTo(id,sensor_1)" in _get_executed_plan(
        basics.one_sensor, spark, dirty_dir
    )
    plan = _get_executed_plan(windows.ten_minute_counts, spark, dirty_dir)
    assert (
        "LessThanOrEqual(epoch_s,4000000000)" in plan
        and "ReadSchema: struct<id:string,epoch_s:bigint>" in plan
    )


@pytest.mark.parametrize(
    "query",
    [aggregates.top_two, aggregates.hottest_readings, words.sender_top_words],
    ids=lambda query: query.__name__,
)
def test_top_n_applies_group_limit_before_shuffle(spark, dirty_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", _get_executed_plan(query, spark, dirty_dir)
    )


@pytest.mark.parametrize(
    "query",
    [aggregates.running_totals, frames.three_row_means, frames.means_up_to_time],
    ids=lambda query: query.__name__,
)
def test_full_dataset_is_shuffled_once_by_slice(spark, dirty_dir, query):
    """The plan branch that carries the full dataset has no exchange below the topmost one."""
    plan_lines = _get_executed_plan(query, spark, dirty_dir).splitlines()
    lines_above_scan = plan_lines[
        : next(index for index, line in enumerate(plan_lines) if "FileScan" in line)
    ]
    exchanges = [line for line in lines_above_scan if "Exchange" in line]
    assert len(exchanges) == 1 and "_slice" in exchanges[0]


@pytest.mark.parametrize(
    "query",
    [words.documents_word_count, aggregates.temperature_quantiles],
    ids=lambda query: query.__name__,
)
def test_single_aggregation_uses_one_shuffle(spark, dirty_dir, query):
    assert _get_executed_plan(query, spark, dirty_dir).count("Exchange") == 1


def test_offsets_are_bit_packed_before_shuffle(spark, dirty_dir):
    assert "partial_bit_or" in _get_executed_plan(
        topics.partition_offsets, spark, dirty_dir
    )


def test_lines_are_parsed_once(spark, dirty_dir):
    assert (
        _get_executed_plan(backfills.highest_temperatures, spark, dirty_dir).count(
            "RLIKE"
        )
        == 2
    )


def test_assign_line_ids_does_not_shuffle_text_lines(spark, tmp_path):
    add_text_file(tmp_path, ["one", "two"])
    plan = _get_executed_plan(
        lambda session, data_dir: assign_line_ids(
            read_lines(session, data_dir, "text")
        ),
        spark,
        tmp_path,
    )
    assert "Exchange" not in plan[: plan.index("FileScan")]


@pytest.mark.parametrize(
    ("job", "table", "options"),
    [
        (count_words_running, "text_lines", {"input_format": "parquet"}),
        (track_maxima, "sensor_readings", {}),
        (stream_cumulative_mean, "sensor_readings", {}),
        (stream_mean_by_time, "sensor_readings", {}),
        (stream_mean_by_rows, "sensor_readings", {}),
    ],
)
def test_micro_batch_is_scanned_at_most_three_times(
    spark, tmp_path, monkeypatch, job, table, options
):
    """Spark's numInputRows counts the source rows read across all scans of a micro-batch."""
    rows = dirty_tables.generate_table_rows(table)
    input_row_counts = []
    await_termination = StreamingQuery.awaitTermination

    def await_and_record_input_rows(query):
        await_termination(query)
        input_row_counts.extend(
            progress.numInputRows for progress in query.recentProgress
        )

    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_and_record_input_rows)
    dirty_tables.deliver(tmp_path / "in", table, rows)
    job(spark, str(tmp_path / "in"), str(tmp_path / "out"), **options)
    assert len(rows) <= sum(input_row_counts) <= 3 * len(rows)


def test_word_count_accesses_state_only_for_keys_in_batch(spark, tmp_path, monkeypatch):
    state_progress = []
    await_termination = StreamingQuery.awaitTermination

    def await_and_record_state_progress(query):
        await_termination(query)
        state_progress.extend(
            progress.stateOperators[0] for progress in query.recentProgress
        )

    monkeypatch.setattr(
        StreamingQuery, "awaitTermination", await_and_record_state_progress
    )
    for stride in (1, 20):
        add_text_file(
            tmp_path / "in", [f"w{number}" for number in range(0, 100_000, stride)]
        )
        totals_df = count_words_running(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert dict(totals_df.groupBy("cnt").count().collect()) == {1: 100_000, 2: 5000}
    metrics = state_progress[-1].customMetrics
    assert (
        state_progress[-1].numRowsUpdated == 5000
        and metrics["rocksdbGetCount"] <= 2 * 5000
    )
    assert (
        metrics["rocksdbTotalBytesReadThroughIterator"] == 0
        and not (tmp_path / "out/_checkpoint/state").exists()
    )


@pytest.mark.parametrize(
    "query", [basics.tokens, words.line_pieces], ids=lambda query: query.__name__
)
def test_lines_are_split_once(spark, dirty_dir, query):
    assert _get_executed_plan(query, spark, dirty_dir).count("split(") == 1
