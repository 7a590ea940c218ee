"""Tests that user-defined SQL statements produce the same results as Spark batch SQL."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest

from rillwork.jobs import statements
from rillwork.operators.readings import filter_timed_readings
from rillwork.queries.inputs import stored_readings, table_path
from rillwork.sources.tables import READINGS_SCHEMA
from tests.comparing import assert_rows_equal, collect_rows
from tests.dirty_tables import split_into_parts
from tests.streams import run_with_simulated_crash

_OVER_SQL_TEMPLATE = (
    "SELECT seq, {} OVER (PARTITION BY id ORDER BY {}) AS x FROM readings"
)


def _run_batch_sql(session, df, statement):
    timestamped_df = df.selectExpr("*", "try_cast(epoch_s AS TIMESTAMP) AS ts")
    return session.sql(
        statement.replace("FROM readings", "FROM {rows}"), rows=timestamped_df
    )


GROUP_BY_STATEMENTS = {
    "expressions": """
        SELECT length(r.id) AS letters, count(*) FILTER (WHERE temperature > 20) AS warm, sum(seq) - min(seq) AS rest,
            avg(seq) AS mean_seq, max(id) AS last_id, sum(temperature) AS total
        FROM readings r WHERE seq % 5 != 0 GROUP BY letters HAVING count(*) % 7 != 0""",
    "functions of aggregates": """
        SELECT nullif(length(id), 8) AS letters, to_json(struct(max(seq) AS last)) AS as_json,
            array_join(transform(array(min(seq), max(seq)), x -> x + count(*)), '-') AS ends
        FROM readings GROUP BY 1 HAVING count(*) BETWEEN 2 AND max(seq)""",
    "hidden key": "SELECT count(temperature) AS n, sum(decimal(seq)) AS total FROM readings GROUP BY id, seq % 2",
}


@pytest.mark.parametrize("name", GROUP_BY_STATEMENTS)
def test_replayed_changelog_matches_batch_sql(spark, dirty_dir, tmp_path, name):
    source = table_path(str(dirty_dir), "sensor_readings")
    net_counts = Counter()
    changelog_df = statements.track_sql_groups(
        spark, source, str(tmp_path / "out"), GROUP_BY_STATEMENTS[name]
    )
    rows_by_repr = {}
    for _, _, is_add, *row in sorted(
        collect_rows(changelog_df), key=lambda change: change[:2]
    ):
        rows_by_repr[repr(row)] = tuple(row)
        net_counts[repr(row)] += 1 if is_add else -1
        assert net_counts[repr(row)] >= 0
    expected_df = _run_batch_sql(
        spark, stored_readings(spark, str(dirty_dir)), GROUP_BY_STATEMENTS[name]
    )
    assert_rows_equal(
        [rows_by_repr[row_repr] for row_repr in net_counts.elements()], expected_df
    )


OVER_WINDOW_STATEMENTS = {
    "any aggregate by rows": _OVER_SQL_TEMPLATE.format(
        "collect_list(seq)", "ts, seq ROWS 10 PRECEDING"
    )
    + " WHERE seq % 3 != 0",
    "seconds": _OVER_SQL_TEMPLATE.format("sum(seq)", "epoch_s RANGE 7 PRECEDING"),
    "no partition": """
        SELECT r.seq, 1 + max(seq) OVER (ORDER BY r.ts RANGE INTERVAL '1' HOUR PRECEDING) AS x FROM readings r""",
    "any aggregate by time": _OVER_SQL_TEMPLATE.format(
        "approx_count_distinct(seq % 5)", "ts RANGE INTERVAL 9 SECONDS PRECEDING"
    ),
    "panes": """
        SELECT seq, min(temperature) OVER w AS low, max(id) OVER w AS name, avg(temperature) OVER w AS mean,
            bit_xor(seq) OVER w AS bits, var_pop(seq % 7) OVER w AS spread
        FROM readings WINDOW w AS (PARTITION BY length(id) ORDER BY ts RANGE INTERVAL 20 SECONDS PRECEDING)""",
    "peers only": _OVER_SQL_TEMPLATE.format("count(*)", "ts RANGE CURRENT ROW"),
    "a range without peers": _OVER_SQL_TEMPLATE.format(
        "count(*)", "ts, seq RANGE CURRENT ROW"
    ),
    "percentiles by time": """
        SELECT seq, percentile(temperature, 0.5) OVER w AS middle, percentile(temperature, 0.1) OVER w AS low
        FROM readings WINDOW w AS (PARTITION BY id ORDER BY ts RANGE INTERVAL 40 SECONDS PRECEDING)""",
    "percentiles up to a time": _OVER_SQL_TEMPLATE.format(
        "percentile(temperature, 0.75)", "epoch_s"
    ),
    "percentiles up to a row": _OVER_SQL_TEMPLATE.format(
        "percentile(seq % 50, array(0, 0.5))", "ts, seq"
    ),
    "unbounded": """
        SELECT seq, sum(temperature) OVER (PARTITION BY id ORDER BY ts) AS to_time,
            count_if(temperature > 20) OVER (PARTITION BY id ORDER BY ts, seq) AS to_row,
            last(temperature) IGNORE NULLS OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS filled
        FROM readings""",
    "several windows and a filter above them": """
        WITH numbered AS (
            SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS n,
                lag(seq, 2, -1) OVER (PARTITION BY seq % 2 ORDER BY ts, seq) AS earlier,
                sum(seq) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS before
            FROM readings)
        SELECT seq, id, n, earlier, before FROM numbered WHERE n % 3 != 0""",
}

TUMBLING_WINDOW_STATEMENTS = {
    "partial": """
        SELECT id, window.start, avg(temperature) AS mean, stddev_pop(seq % 9) AS spread, min_by(seq, -seq) AS latest,
            count(*) FILTER (WHERE temperature > 20) AS warm
        FROM readings WHERE seq % 7 != 0 GROUP BY id, window(ts, '5 minutes') HAVING count(*) > 1""",
    "distinct": "SELECT window, count(DISTINCT id) AS sensors FROM readings GROUP BY window(ts, '90 seconds')",
    "percentiles and sets": """
        SELECT id, window.end, percentile(temperature, 0.9) FILTER (WHERE seq % 2 = 0) AS high, avg(seq) AS mean,
            median(seq % 5) AS middle, sort_array(collect_set(seq % 3)) AS rests
        FROM readings GROUP BY id, window(ts, '5 minutes')""",
    "percentiles and rows": """
        SELECT median(seq % 5) AS middle, sort_array(collect_list(seq % 3)) AS rests
        FROM readings GROUP BY window(ts, '1 minute')""",
    "whole": "SELECT window.end, median(seq) AS middle, count(*) AS n FROM readings GROUP BY window(ts, '1 minute')",
}


@pytest.mark.parametrize("name", OVER_WINDOW_STATEMENTS)
def test_batch_over_query_matches_spark_sql(request, side_by_side, dirty_dir, name):
    def check(session, name):
        readings_df = stored_readings(session, str(dirty_dir))
        statement = OVER_WINDOW_STATEMENTS[name]
        expected_df = _run_batch_sql(
            session, filter_timed_readings(readings_df), statement
        )
        assert_rows_equal(
            statements.run_batch_over_query(readings_df, statement), expected_df
        )

    side_by_side(request.node, check)


@pytest.mark.parametrize("name", [*OVER_WINDOW_STATEMENTS, *TUMBLING_WINDOW_STATEMENTS])
def test_streaming_windows_match_batch_sql_without_late_rows(
    request, side_by_side, dirty_dir, tmp_path, name
):
    def check(session, name):
        session.conf.set("spark.sql.shuffle.partitions", 2)
        job = (
            statements.run_sql_frames
            if name in OVER_WINDOW_STATEMENTS
            else statements.run_sql_windows
        )
        job = partial(
            job,
            session,
            statement=(
                statement := (OVER_WINDOW_STATEMENTS | TUMBLING_WINDOW_STATEMENTS)[name]
            ),
            delay_s=30,
        )
        rows = sorted(
            collect_rows(
                filter_timed_readings(stored_readings(session, str(dirty_dir)))
            ),
            key=lambda row: row[2] + row[0] % 30,
        )
        rows = [(seq, *row[1:]) for seq, row in enumerate(rows)]
        result = run_with_simulated_crash(
            job,
            tmp_path / name,
            "sensor_readings",
            split_into_parts(rows),
            end_of_input=True,
        )
        assert_rows_equal(
            result,
            _run_batch_sql(
                session, session.createDataFrame(rows, READINGS_SCHEMA), statement
            ),
        )

    side_by_side(request.node, check)
