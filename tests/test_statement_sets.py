"""Tests for multiple SQL statements on one stream: shared scans, state size, crash recovery and validation."""

from __future__ import annotations

import datetime as dt
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillwork import cli
from rillwork.jobs import statements
from rillwork.plans.slices import MIN_ROWS_SETTING
from rillwork.queries.inputs import union_with_labels
from rillwork.queries.statements import (
    BRANCH_COLUMNS,
    STATEMENT_SET_SQL,
    WINDOWS_FRAMES_AND_MAXIMA,
)
from rillwork.sinks.tables import Table, read_table
from rillwork.sources.tables import READINGS_SCHEMA, stream_parquet
from rillwork.streaming.runner import OutOfOrderInput, Pace
from rillwork.streaming.statements import NamedStream, StatementSet
from tests import dirty_tables
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.streams import add_text_file, run_with_simulated_crash

TRADES_SCHEMA = "`trade no` INT, `at` TIMESTAMP, _time STRING, `price.net` DECIMAL(9, 2), tags ARRAY<STRING>"


def test_statements_share_source_scan_and_recover_from_crash_between_outputs(
    spark, tmp_path, monkeypatch
):
    lines = [line for *_, line in dirty_tables.generate_table_rows("sensor_lines")]
    numbered_lines = [
        (line_id, "", line) for line_id, line in enumerate(lines, start=1)
    ]
    dirty_tables.deliver(
        tmp_path / "sensor_lines.parquet", "sensor_lines", numbered_lines
    )
    for part in dirty_tables.split_into_parts(lines, 2):
        add_text_file(tmp_path / "in", part)
    session = spark.newSession()
    original_append = Table.append
    original_await = StreamingQuery.awaitTermination
    input_counts = []
    session.conf.set(MIN_ROWS_SETTING, 10**6)
    paths = str(tmp_path / "in"), str(tmp_path / "out")
    job = partial(
        statements.run_sql_on_lines,
        session,
        *paths,
        WINDOWS_FRAMES_AND_MAXIMA,
        pace=Pace(1),
    )

    def append_or_fail(table, df, batch_id):
        if batch_id == 1 and table.folder.path.endswith("over_3"):
            raise OSError("a failure made up for the test")
        return original_append(table, df, batch_id)

    def await_and_record_input_counts(query):
        original_await(query)
        input_counts.extend(progress.numInputRows for progress in query.recentProgress)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Table, "append", append_or_fail)
        job()
    assert (tmp_path / "out/over_all/batch=1").exists() and not (
        tmp_path / "out/over_3/batch=1"
    ).exists()
    monkeypatch.setattr(
        StreamingQuery, "awaitTermination", await_and_record_input_counts
    )
    result_df = union_with_labels(job(end_of_input=True), "branch").selectExpr(
        *BRANCH_COLUMNS
    )
    assert_matches_sql(result_df, tmp_path, STATEMENT_SET_SQL)
    # Allow two scans: one counts the lines in each file split to assign line numbers, and one reads them.
    assert sum(input_counts) <= 2 * len(part)


def test_state_stores_partial_aggregates_and_evicts_closed_windows(spark, tmp_path):
    """Three sensors each emit 100 readings per second for 25 seconds, split into two micro-batches."""
    rows = [(n, f"s{n % 3}", n // 300, n % 17 / 10) for n in range(7500)]
    over_template = "SELECT seq, max(temperature) OVER (PARTITION BY id ORDER BY ts {}) AS high FROM readings"
    tumbling_template = "SELECT id, avg(temperature), {} FROM readings GROUP BY id, window(ts, '10 seconds')"
    sql_by_name = {
        "windows": tumbling_template.format("stddev(temperature)"),
        "distinct": tumbling_template.format("count(DISTINCT temperature)"),
        "median": tumbling_template.format("median(temperature)"),
        "recent": over_template.format("RANGE INTERVAL 5 SECONDS PRECEDING"),
        "ever": over_template.format("ROWS UNBOUNDED PRECEDING"),
    }
    for part in dirty_tables.split_into_parts(rows, 2):
        dirty_tables.deliver(tmp_path / "in", "sensor_readings", part)
    stream_df = stream_parquet(
        spark, str(tmp_path / "in"), READINGS_SCHEMA, 1
    ).withColumn("ts", F.timestamp_seconds("epoch_s"))
    statements.run_statements(
        stream_df,
        NamedStream("readings", "seq", "ts"),
        str(tmp_path / "out"),
        sql_by_name,
    )
    expected_counts = {
        "windows-windows": 3,
        "distinct-windows": 3 * 17,
        "median-windows": 3 * 17,
    }
    expected_counts |= {
        "recent-frame0": 3 * 5,
        "ever-frame0": 3,
        "ever-waiting": 2 * 300,
    }
    assert {
        name: read_table(spark, f"{tmp_path}/out/_checkpoint/state/{name}").count()
        for name in expected_counts
    } == expected_counts


def test_supports_custom_schema_with_subsecond_timestamps_and_special_column_names(
    spark, tmp_path
):
    start = dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=dt.UTC)
    events = [(1, 100), (2, 700), (3, 450), (4, 449), (5, None), (6, 1250), (7, 999)]
    rows = [
        (n, millis and start + dt.timedelta(milliseconds=millis), "x", None, ["a", "b"])
        for n, millis in events
    ]
    trades_df = spark.createDataFrame(rows, TRADES_SCHEMA).withColumn(
        "price.net", F.col("trade no").cast("decimal(9, 2)")
    )
    trades_df.write.parquet(str(tmp_path / "in"))
    sql_by_name = {
        "priced": "SELECT `trade no` AS n, `at`, _time, int(`price.net`) AS price FROM Trades WHERE `trade no` > 1",
        "halves": "SELECT unix_millis(window.end), sum(price) FROM priced GROUP BY window(`at`, '500 milliseconds')",
        "moving": "SELECT n, sum(price) OVER (ORDER BY `at` RANGE INTERVAL '0.55' SECOND PRECEDING) FROM priced",
        "tags": "SELECT tag, count(*) AS n FROM trades LATERAL VIEW explode(tags) AS tag GROUP BY tag HAVING n = 7",
    }
    stream_df = spark.readStream.schema(TRADES_SCHEMA).parquet(str(tmp_path / "in"))
    named_stream = NamedStream("trades", "trade no", "at", delay_s=0.25)
    outputs = statements.run_statements(
        stream_df, named_stream, str(tmp_path / "out"), sql_by_name, end_of_input=True
    )
    assert (
        outputs["priced"].columns == ["n", "at", "_time", "price"]
        and outputs["priced"].count() == 6
    )
    assert_rows_equal(outputs["halves"], [(-500, 7), (0, 2), (500, 6)])
    assert_rows_equal(outputs["moving"], [(3, 3), (2, 5), (6, 8)])
    assert_rows_equal(outputs["tags"], [(7, 1, True, "a", 7), (7, 2, True, "b", 7)])
    assert not spark.catalog.tableExists("priced")


def test_prunes_unused_columns(spark, tmp_path):
    spark.createDataFrame([], TRADES_SCHEMA).write.parquet(str(tmp_path / "in"))
    df = spark.read.parquet(str(tmp_path / "in"))
    sql_by_name = {
        "tagged": "SELECT count(*) FROM (SELECT * FROM trades) WHERE size(tags) > 0"
    }
    pruned_df = StatementSet(
        df, NamedStream("trades", "trade no", "at"), sql_by_name
    ).pruned(df)
    assert (
        "ReadSchema: struct<trade no:int,tags:array<string>>"
        in pruned_df._jdf.queryExecution().toString()
    )


@pytest.mark.parametrize(
    ("options", "named", "refusal"),
    [
        ({}, {}, ValueError),
        ({}, {"../up": "SELECT * FROM trades"}, ValueError),
        ({}, {"Trades": "SELECT * FROM trades"}, ValueError),
        ({"order": "_time"}, {"a": "SELECT * FROM trades"}, TypeError),
        ({"time": "missing"}, {"a": "SELECT * FROM trades"}, TypeError),
    ],
)
def test_rejects_invalid_statement_set_before_job_starts(
    spark, tmp_path, options, named, refusal
):
    options = {
        "name": "trades",
        "order": "trade no",
        "time": "at",
        "schema": TRADES_SCHEMA,
        **options,
    }
    with pytest.raises(refusal):
        statements.run_sql_on_table(
            spark, str(tmp_path), str(tmp_path / "out"), statements=named, **options
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(("seq", "refusal"), [(1, OutOfOrderInput), (None, ValueError)])
def test_out_of_order_or_null_seq_fails_job(spark, tmp_path, seq, refusal):
    job = partial(
        statements.track_sql_groups,
        spark,
        statement="SELECT count(*) AS n FROM readings",
    )
    with pytest.raises(refusal, match="seq"):
        run_with_simulated_crash(
            job, tmp_path, "sensor_readings", [[(5, "a", 0, 1.0)], [(seq, "a", 0, 1.0)]]
        )


def test_cli_accepts_named_statements(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    add_text_file(tmp_path / "in", ["a,1,2", "b,1,3"])
    statement_args = [
        "a=SELECT upper(id) || '!' FROM readings WHERE id = 'a'",
        "total=SELECT sum(temperature) FROM readings",
    ]
    path_args = ["--source", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    cli.main(
        ["run-sql-on-lines", *path_args, "--statements", *statement_args, "--show", "5"]
    )
    stdout = capsys.readouterr().out
    assert "A!" in stdout and "5.0" in stdout
