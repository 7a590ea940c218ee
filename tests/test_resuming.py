"""Test that streaming jobs produce the same rows regardless of micro-batch boundaries and restarts.

Each job processes the first part of its input table, stops, and restarts on the remainder with one
file per batch. The last commit is deleted before the restart to simulate a crash, so that batch is replayed.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from rillwork.functions.text import decode_utf8
from rillwork.jobs import (
    changelogs,
    readings,
    sensor_streams,
    statements,
    topics,
    windows,
    words,
)
from rillwork.operators import aggregates
from rillwork.plans.joins import union_by_name
from rillwork.queries import aggregates as aggregate_queries
from rillwork.queries import changelogs as changelog_queries
from rillwork.queries import frames as frame_queries
from rillwork.queries import readings as reading_queries
from rillwork.queries import sensor_lines as line_queries
from rillwork.queries import statements as sql_queries
from rillwork.queries import topics as topic_queries
from rillwork.queries import user_functions as function_queries
from rillwork.queries import windows as window_queries
from rillwork.queries import words as word_queries
from rillwork.queries.inputs import union_with_labels
from rillwork.streaming.runner import Pace
from tests import dirty_tables
from tests.comparing import assert_matches_sql
from tests.streams import delete_last_commit


class ResumeCase(NamedTuple):
    table: str
    job: Callable
    statement: str
    options: dict = {}
    shape: Callable = lambda result: result
    closes: bool = False


def _union_branches(outputs):
    labeled_dfs = [
        df.withColumnRenamed("window_end", "ts").withColumn("branch", F.lit(name))
        for name, df in outputs.items()
    ]
    return union_by_name(*labeled_dfs).replace("moving_mean", "over_3", "branch")


def _select_window_columns(outputs):
    return _union_branches(outputs).select(
        "branch", "id", "ts", "line_id", "cnt", "avg_temp"
    )


def _decode_records(records):
    return records.select(
        "topic",
        decode_utf8("msg_key").alias("msg_key"),
        decode_utf8("msg_value").alias("message"),
    )


def _lines_case(
    job,
    statement,
    transform=lambda result: result,
    closes=False,
    table="sensor_lines",
    **options,
):
    return ResumeCase(
        table, job, statement, {"input_format": "parquet", **options}, transform, closes
    )


def _readings_case(
    job, statement, transform=lambda result: result, closes=False, **options
):
    return ResumeCase("sensor_readings", job, statement, options, transform, closes)


def _sql_case(job, statement, reference_sql, closes=True):
    return ResumeCase(
        "sensor_readings", job, reference_sql, {"statement": statement}, closes=closes
    )


def _topic_case(job, statement, transform=lambda result: result, **options):
    return ResumeCase("topic_messages", job, statement, options, transform)


CASES = {
    "running words": _lines_case(
        words.count_words_running,
        word_queries.RUNNING_WORD_COUNT_SQL,
        table="text_lines",
    ),
    "word totals": _lines_case(
        words.keep_word_totals, word_queries.LATEST_WORD_TOTALS_SQL, table="text_lines"
    ),
    "window words": ResumeCase(
        "text_lines", words.count_words_per_window, word_queries.WINDOW_WORD_COUNTS_SQL
    ),
    "load": _lines_case(sensor_streams.load_readings, line_queries.READINGS_TABLE_SQL),
    "csv export": _lines_case(
        sensor_streams.export_sensor, line_queries.EXPORTED_SENSOR_SQL
    ),
    "filter and max": _lines_case(
        sensor_streams.filter_and_track_maxima,
        line_queries.FILTERED_AND_MAXIMA_SQL,
        lambda outputs: _union_branches(outputs).select(
            "branch", "line_id", "id", "temperature"
        ),
    ),
    "event-time windows": _lines_case(
        sensor_streams.window_readings,
        line_queries.EVENT_TIME_WINDOWS_SQL,
        _select_window_columns,
        closes=True,
    ),
    "hashes in SQL": _lines_case(
        sensor_streams.hash_ids, line_queries.ID_HASHES_SQL, via_sql=True
    ),
    "pieces in SQL": _lines_case(
        sensor_streams.split_ids, line_queries.ID_PIECES_SQL, via_sql=True
    ),
    "mean changes": _lines_case(
        sensor_streams.track_means, line_queries.MEAN_CHANGES_SQL
    ),
    "top two changes": _lines_case(
        sensor_streams.track_top_two, line_queries.TOP_TWO_CHANGES_SQL
    ),
    "archive": _readings_case(
        readings.archive_by_day, reading_queries.ARCHIVED_DAYS_SQL
    ),
    "first copies": _readings_case(
        readings.drop_retransmissions, reading_queries.FIRST_COPIES_SQL
    ),
    "latest": _readings_case(
        readings.upsert_latest,
        reading_queries.LATEST_READINGS_SQL,
        lambda df: df.drop("seq"),
        snapshot=None,
    ),
    "maxima": _readings_case(readings.keep_maxima, aggregate_queries.SENSOR_MAXIMA_SQL),
    "max changes": _readings_case(
        readings.track_maxima, aggregate_queries.MAXIMUM_CHANGES_SQL
    ),
    "moments": _readings_case(
        readings.keep_aggregate,
        aggregate_queries.SENSOR_MOMENTS_SQL,
        aggregate=aggregates.moments(),
    ),
    "rises": _readings_case(
        readings.keep_aggregate,
        aggregate_queries.LONGEST_RISES_SQL,
        aggregate=aggregates.longest_increasing_run(),
        columns=[
            "seq",
            "temperature",
        ],
    ),
    "histograms": _readings_case(
        readings.keep_aggregate,
        aggregate_queries.TEMPERATURE_HISTOGRAMS_SQL,
        aggregate=aggregates.histogram(),
    ),
    "table aggregate changes": _readings_case(
        readings.track_aggregate,
        function_queries.OWN_TABLE_AGGREGATE_SQL,
        aggregate=aggregates.highest(),
        emit_unchanged=True,
    ),
    "two aggregates' changes": _readings_case(
        readings.track_aggregates,
        function_queries.OWN_AGGREGATE_CHANGES_SQL,
        aggregates={
            "mean": aggregates.mean("value", 1e-9),
            "rise": aggregates.longest_rise_length("value"),
        },
    ),
    "windows in SQL": _sql_case(
        statements.run_sql_windows,
        sql_queries.TEN_SECOND_COUNTS,
        sql_queries.WINDOW_COUNTS_SQL,
    ),
    "rows in SQL": _sql_case(
        statements.run_sql_frames,
        sql_queries.THREE_ROW_FRAMES,
        sql_queries.THREE_ROW_FRAMES_SQL,
    ),
    "range in SQL": _sql_case(
        statements.run_sql_frames,
        sql_queries.MINUTE_FRAMES,
        sql_queries.MINUTE_FRAMES_SQL,
    ),
    "groups in SQL": _sql_case(
        statements.track_sql_groups,
        sql_queries.SENSOR_SUMMARIES,
        sql_queries.GROUP_CHANGES_SQL,
        closes=False,
    ),
    "groups leave": _sql_case(
        statements.track_sql_groups,
        sql_queries.COOL_SENSORS,
        sql_queries.COOL_SENSOR_CHANGES_SQL,
        closes=False,
    ),
    "distinct and spread in SQL": _sql_case(
        statements.track_sql_groups,
        sql_queries.HOURLY_SPREADS,
        sql_queries.HOURLY_SPREAD_CHANGES_SQL,
        closes=False,
    ),
    "statement set": _lines_case(
        statements.run_sql_on_lines,
        sql_queries.STATEMENT_SET_SQL,
        lambda outputs: union_with_labels(outputs, "branch").selectExpr(
            *sql_queries.BRANCH_COLUMNS
        ),
        closes=True,
        statements=sql_queries.WINDOWS_FRAMES_AND_MAXIMA,
    ),
    "own schema": ResumeCase(
        "text_lines",
        statements.run_sql_on_table,
        sql_queries.SENDER_TOTALS_SQL,
        {
            "name": "lines",
            "order": "line_id",
            "time": "sent_at",
            "statements": {"totals": sql_queries.SENDER_TOTALS},
        },
        lambda outputs: outputs["totals"],
        closes=True,
    ),
    "chained statements": _readings_case(
        statements.run_sql_on_table,
        sql_queries.BAND_CHANGES_SQL,
        lambda outputs: outputs["bands"],
        name="readings",
        order="seq",
        statements=sql_queries.BANDS_OF_MAXIMA,
    ),
    "ragged table aggregate": _lines_case(
        sensor_streams.track_line_aggregate,
        function_queries.COMMONEST_CHANGES_SQL,
        aggregate=aggregates.most_frequent(),
        emit_unchanged=True,
    ),
    "inserts": ResumeCase(
        "temp_changes", changelogs.forward_inserts, changelog_queries.INSERTS_SQL
    ),
    "materialize": ResumeCase(
        "temp_changes", changelogs.materialize, changelog_queries.LIVE_ROWS_SQL
    ),
    "upserts": ResumeCase(
        "temp_changes",
        changelogs.apply_upserts,
        changelog_queries.UPSERTED_ROWS_SQL,
        {"snapshot": None},
    ),
    "bands": ResumeCase(
        "temp_changes", changelogs.total_bands, changelog_queries.BAND_TOTALS_SQL
    ),
    "mean by rows": _readings_case(
        windows.stream_mean_by_rows,
        frame_queries.STREAMED_THREE_ROW_MEANS_SQL,
        closes=True,
    ),
    "mean by time": _readings_case(
        windows.stream_mean_by_time,
        frame_queries.STREAMED_MINUTE_MEANS_SQL,
        closes=True,
    ),
    "cumulative mean": _readings_case(
        windows.stream_cumulative_mean,
        frame_queries.STREAMED_CUMULATIVE_MEANS_SQL,
        closes=True,
    ),
    "late": _readings_case(windows.collect_late, window_queries.LATE_READINGS_SQL),
    "leaderboard": _readings_case(
        windows.rank_hottest, window_queries.HOTTEST_SENSORS_SQL
    ),
    "events": ResumeCase(
        "events",
        windows.count_per_window,
        window_queries.EVENT_COUNTS_SQL,
        {"key": "event_type", "time": "ts"},
    ),
    "consume": _topic_case(
        topics.consume_text, topic_queries.CONSUMED_MESSAGES_SQL, topic="words"
    ),
    "publish": _lines_case(
        topics.publish_lines,
        topic_queries.PUBLISHED_LINES_SQL,
        table="text_lines",
        topic="lines_out",
    ),
    "ingest": _topic_case(
        topics.ingest_readings, topic_queries.INGESTED_READINGS_SQL, topic="readings"
    ),
    "topic words": _topic_case(
        topics.total_words, topic_queries.TOPIC_WORD_TOTALS_SQL, topic="words"
    ),
    "relay": _topic_case(
        topics.relay_window_counts,
        topic_queries.RELAYED_WINDOW_COUNTS_SQL,
        _decode_records,
        topic="readings",
        to_topic="window_counts",
    ),
}


def _assert_incremental_runs_match(
    session, case: ResumeCase, dirty_dir: Path, work_dir: Path
) -> None:
    source, output = work_dir / "in", work_dir / "out"
    options = {
        **case.options,
        "output": str(output),
        "records" if case.table == "topic_messages" else "source": str(source),
    }
    if "snapshot" in options:
        options["snapshot"] = str(dirty_dir / "sensor_snapshot.parquet")

    first_batch, *remaining_batches = dirty_tables.split_into_parts(
        dirty_tables.generate_table_rows(case.table)
    )
    dirty_tables.deliver(source, case.table, first_batch)
    case.job(session, **options)
    delete_last_commit(output)
    for batch in remaining_batches:
        dirty_tables.deliver(source, case.table, batch)
    result = case.job(
        session,
        **options,
        **({"end_of_input": True} if case.closes else {}),
        pace=Pace(files_per_batch=1),
    )
    assert_matches_sql(case.shape(result), dirty_dir, case.statement)


@pytest.mark.parametrize("name", CASES)
def test_output_is_independent_of_batch_boundaries_and_restarts(
    request, side_by_side, dirty_dir, tmp_path_factory, name
):
    base_dir = tmp_path_factory.getbasetemp() / "resuming"
    side_by_side(
        request.node,
        lambda session, name: _assert_incremental_runs_match(
            session, CASES[name], dirty_dir, base_dir / name.replace(" ", "-")
        ),
    )
