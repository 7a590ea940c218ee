"""End-to-end tests from text input to printed output, using seven readings with hand-computed results."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from rillwork.functions.printing import format_changelog_row, format_row
from rillwork.jobs import loads, sensor_streams, words, statements
from rillwork.operators import aggregates, folds
from rillwork.operators.changelog import max_changelog, to_changelog, top_two_changelog
from rillwork.operators.parsing import parse_lines
from rillwork.plans.slices import SlicePlan
from rillwork.sources.lines import assign_line_ids, read_lines
from rillwork.streaming.runner import Pace
from tests.comparing import assert_rows_equal
from tests import dirty_tables
from tests.streams import add_text_file

# id, epoch seconds, temperature
LINES = [
    "sensor_1,1547718199,35.8",
    "sensor_6,1547718201,15.4",
    "sensor_7,1547718202,6.7",
    "sensor_10,1547718205,38.1",
    "sensor_1,1547718207,37.9",
    "sensor_1,1547718208,32.4",
    "sensor_1,1547718209,39",
]
UNFILLED_SENTINEL = "-1.7976931348623157E308"


def _format_changes(changes, columns, **format_options) -> list[str]:
    return [
        row[0]
        for row in changes.orderBy("line_id", "step")
        .select(format_changelog_row(changes, columns, **format_options))
        .collect()
    ]


def _epoch_micros(minute: int, second: int) -> int:
    return (
        int(
            dt.datetime(
                2019, 1, 17, 9, minute, second, tzinfo=dt.timezone.utc
            ).timestamp()
        )
        * 10**6
    )


def _expected_top_two_lines() -> list[str]:
    """Return the expected top-two changelog lines.

    Each sensor's first reading inserts two ranks; each later sensor_1 reading retracts and reinserts both.
    """
    changes = [
        (True, sensor, first_temp, UNFILLED_SENTINEL)
        for sensor, _, first_temp in (line.split(",") for line in LINES[:4])
    ]
    top_two_states = [
        ("35.8", UNFILLED_SENTINEL),
        ("37.9", "35.8"),
        ("37.9", "35.8"),
        ("39.0", "37.9"),
    ]
    for old, new in zip(top_two_states, top_two_states[1:]):
        changes += [(False, "sensor_1", *old), (True, "sensor_1", *new)]
    return [
        f"result> ({str(is_add).lower()},{sensor},{value},{rank})"
        for is_add, sensor, *values in changes
        for rank, value in enumerate(values, 1)
    ]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("example")
    add_text_file(source_dir, LINES[:5])
    add_text_file(source_dir, LINES[5:])
    return str(source_dir)


@pytest.fixture(scope="module")
def readings(spark, source):
    return parse_lines(assign_line_ids(read_lines(spark, source, "text")))


def _expected_max_lines() -> list[str]:
    initial_inserts = [
        f"(true,({sensor},{value}))"
        for sensor, _, value in (line.split(",") for line in LINES[:4])
    ]
    updates = [
        f"({is_add},(sensor_1,{value}))"
        for is_add, value in [
            ("false", 35.8),
            ("true", 37.9),
            ("false", 37.9),
            ("true", 39.0),
        ]
    ]
    return initial_inserts + updates


def test_max_changelog_emits_nothing_when_max_is_unchanged(readings):
    changes = max_changelog(
        readings,
        SlicePlan.plan(readings, ["id"], ["line_id"]),
        "temperature",
        "max_temp",
    )
    assert _format_changes(changes, ["id", "max_temp"]) == _expected_max_lines()


def test_sql_group_by_matches_max_changelog(spark, tmp_path):
    fields = [line.split(",") for line in LINES]
    typed_rows = [
        (seq, sensor, int(event_time), float(value))
        for seq, (sensor, event_time, value) in enumerate(fields)
    ]
    for rows in (typed_rows[:5], typed_rows[5:]):
        dirty_tables.deliver(tmp_path / "in", "sensor_readings", rows)
    statement = "SELECT id, max(temperature) AS max_temp FROM readings GROUP BY id"
    paths = str(tmp_path / "in"), str(tmp_path / "out")
    changes = statements.track_sql_groups(
        spark, *paths, statement, Pace(files_per_batch=1)
    )
    assert (
        _format_changes(changes.withColumnRenamed("seq", "line_id"), ["id", "max_temp"])
        == _expected_max_lines()
    )


def test_top_two_reemits_unchanged_ranks(spark, readings, source, tmp_path):
    slices = SlicePlan.plan(readings, ["id"], ["line_id"])
    running_df = folds.compute_running_results(
        readings, slices, ["temperature"], aggregates.highest(2)
    )
    changelogs = [
        top_two_changelog(readings, slices, "temperature", "temp"),
        to_changelog(running_df, slices, F.col(folds.RESULTS), emit_unchanged=True),
        sensor_streams.track_top_two(
            spark, source, str(tmp_path / "built-in"), pace=Pace(files_per_batch=1)
        ),
        sensor_streams.track_line_aggregate(
            spark,
            source,
            str(tmp_path / "own"),
            aggregates.highest(2),
            emit_unchanged=True,
        ),
    ]
    for changes in changelogs:
        assert (
            _format_changes(
                changes, ["id", "temp", "rank"], label="result", nested=False
            )
            == _expected_top_two_lines()
        )
    assert len(_expected_top_two_lines()) == 20


def test_follow_output_prints_in_changelog_order(spark, source, tmp_path, capsys):
    sensor_streams.track_top_two(spark, source, str(tmp_path / "out"))
    loads.follow_output(spark, str(tmp_path / "out" / "changes"), "result")
    assert capsys.readouterr().out.splitlines() == _expected_top_two_lines()


@pytest.mark.parametrize(
    "job",
    [
        sensor_streams.track_means,
        partial(sensor_streams.track_line_aggregate, aggregate=aggregates.mean()),
    ],
    ids=["built-in", "own"],
)
def test_mean_updates_on_every_reading(spark, source, tmp_path, job):
    changes = job(spark, source, str(tmp_path / "out"))
    inserts_df = changes.filter("is_add AND id = 'sensor_1'").select(
        "line_id", "avg_temp"
    )
    assert_rows_equal(inserts_df, [(1, 35.8), (5, 36.85), (6, 106.1 / 3), (7, 36.275)])
    assert changes.count() == 10


@pytest.mark.parametrize("via_sql", [False, True])
def test_split_ids_emits_two_rows_per_id(spark, source, tmp_path, via_sql):
    tokens_df = sensor_streams.split_ids(
        spark, source, str(tmp_path / "out"), via_sql=via_sql
    )
    formatted_df = tokens_df.orderBy("line_id", "pos").select(
        format_row(tokens_df, ["id", "ts", "word", "length"], "sql")
    )
    lines = [row[0] for row in formatted_df.collect()]
    assert len(lines) == 14
    assert lines[6:8] == [
        "sql> sensor_10,2019-01-17 09:43:25.0,word_splitsensor,word_length=6",
        "sql> sensor_10,2019-01-17 09:43:25.0,word_split10,word_length=2",
    ]


def test_tumbling_windows_and_moving_mean(spark, source, tmp_path):
    outputs = sensor_streams.window_readings(
        spark, source, str(tmp_path / "out"), end_of_input=True
    )
    other_sensors = ["sensor_6", "sensor_7", "sensor_10"]
    assert_rows_equal(
        outputs["tumble_10m"],
        [
            ("sensor_1", _epoch_micros(50, 0), 4),
            *[(sensor, _epoch_micros(50, 0), 1) for sensor in other_sensors],
        ],
    )
    assert_rows_equal(
        outputs["tumble_10s"],
        [
            ("sensor_1", _epoch_micros(43, 20), 1),
            ("sensor_1", _epoch_micros(43, 30), 3),
            *[(sensor, _epoch_micros(43, 30), 1) for sensor in other_sensors],
        ],
    )
    means_df = (
        outputs["moving_mean"]
        .filter("id = 'sensor_1'")
        .select("line_id", "cnt", "avg_temp")
    )
    assert_rows_equal(
        means_df, [(1, 1, 35.8), (5, 2, 36.85), (6, 3, 106.1 / 3), (7, 3, 109.3 / 3)]
    )


def test_results_wait_for_watermark_unless_input_ends(spark, source, tmp_path):
    outputs = sensor_streams.window_readings(spark, source, str(tmp_path / "out"))
    assert outputs["tumble_10m"].count() == 0
    assert_rows_equal(outputs["tumble_10s"], [("sensor_1", _epoch_micros(43, 20), 1)])
    assert sorted(row.line_id for row in outputs["moving_mean"].collect()) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_word_count_keeps_empty_tokens_but_running_count_drops_them(spark, tmp_path):
    add_text_file(tmp_path / "in", ["to be  or", " not to be ", "", "  "])
    counts = words.count_words(spark, str(tmp_path / "in"), str(tmp_path / "counts"))
    assert_rows_equal(counts, [("to", 2), ("be", 2), ("or", 1), ("not", 1), ("", 3)])
    running_counts = words.count_words_running(
        spark, str(tmp_path / "in"), str(tmp_path / "running")
    )
    assert_rows_equal(
        running_counts,
        [
            (1, 1, "to", 1),
            (1, 2, "be", 1),
            (1, 3, "or", 1),
            (2, 1, "not", 1),
            (2, 2, "to", 2),
            (2, 3, "be", 2),
        ],
    )
