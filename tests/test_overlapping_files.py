"""Files whose line ids interleave. The gateways and their lines are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import pytest

from rillwork.jobs.sensor_streams import (
    merge_overlapping_files,
    track_top_two,
    window_readings,
)
from rillwork.jobs.statements import run_sql_on_lines, run_sql_on_table
from rillwork.operators.parsing import InvalidLineError
from rillwork.plans.slices import MIN_ROWS_SETTING
from rillwork.queries.statements import WINDOWS_FRAMES_AND_MAXIMA
from rillwork.sinks.tables import read_table
from rillwork.streaming.runner import Pace
from tests.comparing import assert_rows_equal
from tests.dirty_tables import deliver, split_into_parts
from tests.streams import delete_last_commit, run_with_simulated_crash


def _files() -> list[list[tuple]]:
    """Generate files from three gateways that roll over every 40, 55 and 70 line IDs, sorted by last line ID."""
    rng, files = random.Random(0), {}
    for line_id in range(400):
        period = rng.choice([40, 55, 70])
        reading = f"{rng.choice('aab')},{line_id // 3 + rng.randint(-4, 2)},{rng.randint(0, 99)}"
        line = rng.choice([reading] * 9 + ["not a reading"])
        files.setdefault(file_name := f"{period}-{line_id // period}", []).append(
            (line_id, file_name, line)
        )
    return sorted(files.values(), key=lambda lines: lines[-1][0])


def _simulate_reorder_buffer(lag: int) -> tuple[list[tuple], list[tuple]]:
    readings_by_lateness = {False: [], True: []}
    low_watermark = -lag
    for lines in _files():
        for line_id, _, line in lines:
            if len(fields := line.split(",")) == 3:
                readings_by_lateness[line_id < low_watermark].append(
                    (line_id, fields[0], int(fields[1]), float(fields[2]))
                )
        low_watermark = lines[-1][0] - lag
    merged, counts = [], Counter()
    for reading in sorted(
        reading for reading in readings_by_lateness[False] if reading[2] >= 0
    ):
        counts[reading[1]] += 1
        merged.append(
            (
                *reading,
                counts[reading[1]],
                max((earlier[2] - 1 for earlier in merged), default=None),
            )
        )
    return merged, readings_by_lateness[True]


def _make_batches(num_batches: int) -> list[list[tuple]]:
    return [sum(files, []) for files in split_into_parts(_files(), num_batches)]


@pytest.mark.parametrize(("lag", "batches"), [(0, 1), (25, 1), (25, 4), (1000, 2)])
def test_merged_stream_matches_sequential_file_processing(
    request, side_by_side, tmp_path, lag, batches
):
    def check(session, lag, batches):
        job = partial(merge_overlapping_files, session, lag=lag)
        work_dir = tmp_path / f"{lag}-{batches}"
        expected_merged, expected_late = _simulate_reorder_buffer(lag)
        outputs = run_with_simulated_crash(
            job, work_dir, "sensor_lines", _make_batches(batches)
        )
        assert_rows_equal(
            outputs["merged"],
            [reading for reading in expected_merged if reading[0] <= 399 - lag],
        )
        outputs = job(str(work_dir / "in"), str(work_dir / "out"), end_of_input=True)
        assert_rows_equal(outputs["merged"], expected_merged)
        assert_rows_equal(outputs["overdue"], expected_late)
        invalid_lines = [
            line for lines in _files() for line in lines if line[2] == "not a reading"
        ]
        assert_rows_equal(
            read_table(session, str(work_dir / "out/rejected")).drop("status"),
            invalid_lines,
        )

    side_by_side(request.node, check)


JOBS = {
    "statements": partial(run_sql_on_lines, statements=WINDOWS_FRAMES_AND_MAXIMA),
    "windows": window_readings,
    "changelog": lambda *args, **kwargs: {"changes": track_top_two(*args, **kwargs)},
}


@pytest.mark.parametrize("name", JOBS)
def test_files_within_lag_match_single_batch_output(
    request, side_by_side, tmp_path, name
):
    def check(session, name):
        session.conf.set(MIN_ROWS_SETTING, 10**6)
        job = partial(JOBS[name], session, input_format="parquet")
        work_dir = tmp_path / name
        expected = run_with_simulated_crash(
            job,
            work_dir / "at once",
            "sensor_lines",
            _make_batches(1),
            end_of_input=True,
        )
        actual = run_with_simulated_crash(
            partial(job, lag=70),
            work_dir / "lag",
            "sensor_lines",
            _make_batches(3),
            end_of_input=True,
        )
        for output_name, expected_df in expected.items():
            assert_rows_equal(actual[output_name], expected_df, tolerance=0)

    side_by_side(request.node, check)


def test_sql_on_custom_schema_processes_rows_within_lag_in_order(spark, tmp_path):
    session, lag, on_time_rows, late_rows, low_watermark = (
        spark.newSession(),
        25,
        [],
        [],
        0,
    )
    session.conf.set(MIN_ROWS_SETTING, 10**6)
    for lines in _files():
        deliver(tmp_path / "in", "sensor_lines", lines)
        on_time_rows += [line for line in lines if line[0] >= low_watermark]
        late_rows += [line for line in lines if line[0] < low_watermark]
        low_watermark = lines[-1][0] - lag
    statements = {"so_far": "SELECT count(*) AS n FROM lines"}
    job = partial(
        run_sql_on_table,
        session,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        "lines",
        "line_id",
        statements,
    )
    job(lag=lag, pace=Pace(files_per_batch=12))
    delete_last_commit(tmp_path / "out")
    outputs = job(lag=lag, end_of_input=True)
    expected_counts = [
        (line[0], n) for n, line in enumerate(sorted(on_time_rows), start=1)
    ]
    assert_rows_equal(
        outputs["so_far"].filter("is_add").select("line_id", "n"), expected_counts
    )
    assert_rows_equal(outputs["overdue"].select("row.*"), late_rows)
    assert late_rows


def test_strict_mode_fails_on_arrival_of_invalid_line(spark, tmp_path):
    job = partial(merge_overlapping_files, spark, lag=1000, strict=True)
    with pytest.raises(InvalidLineError):
        run_with_simulated_crash(job, tmp_path, "sensor_lines", _make_batches(1))
    assert not (tmp_path / "out/merged").exists()
