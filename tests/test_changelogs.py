"""Test changelog readers and writers against a row-by-row reference replay."""

from __future__ import annotations

from collections import Counter, defaultdict, deque

import pytest

from rillwork.jobs import changelogs, readings, sensor_streams, statements
from rillwork.operators.replay import snapshot_as_of
from rillwork.streaming.runner import Pace
from tests import dirty_tables
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tests.streams import add_text_file, delete_last_commit

CHANGES = dirty_tables.generate_table_rows("temp_changes")


def _replay(changes):
    """Return the seq that deletes each insert, the orphan deletes, and the peak live row count per id."""
    open_inserts = defaultdict(deque)
    closed_by = {}
    orphans = []
    live_counts = Counter()
    max_live_counts = Counter()
    for change in changes:
        seq, is_add, sensor, temperature = change
        open_seqs = open_inserts[sensor, repr(temperature)]
        if is_add:
            open_seqs.append(seq)
            closed_by[seq] = None
        elif open_seqs:
            closed_by[open_seqs.popleft()] = seq
        else:
            orphans.append(change)
            continue
        live_counts[sensor] += 1 if is_add else -1
        max_live_counts[sensor] = max(max_live_counts[sensor], live_counts[sensor])
    return closed_by, orphans, max_live_counts


def _apply_changelog(changes) -> Counter:
    """Apply ``(is_add, row...)`` changes and return the remaining rows. Each delete must match a live row exactly."""
    table = Counter()
    for is_add, *row in changes:
        table[tuple(row)] += 1 if is_add else -1
        assert table[tuple(row)] >= 0, f"{row} was deleted but not there"
    return +table


def test_history_and_point_in_time_snapshot_match_replay(spark, dirty_dir, tmp_path):
    history_df = changelogs.write_history(
        spark, str(dirty_dir / "temp_changes.parquet"), str(tmp_path / "out")
    )
    closed_by, _, _ = _replay(CHANGES)
    assert_rows_equal(
        history_df,
        [
            (seq, sensor, value, closed_by[seq])
            for seq, is_add, sensor, value in CHANGES
            if is_add
        ],
    )

    prefix_closed_by, _, _ = _replay(CHANGES[:300])
    assert_rows_equal(
        snapshot_as_of(history_df, CHANGES[299][0]),
        [
            row[2:]
            for row in CHANGES[:300]
            if row[1] and prefix_closed_by[row[0]] is None
        ],
    )


def test_audit_quarantines_orphan_deletes(spark, dirty_dir, tmp_path):
    report_df = changelogs.audit(
        spark, str(dirty_dir / "temp_changes.parquet"), str(tmp_path)
    )
    _, orphans, max_live_counts = _replay(CHANGES)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "orphans")), orphans)
    assert all(
        row.max_live == max_live_counts[row.id] and row.is_sound == (row.id == "tidy")
        for row in report_df.collect()
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (changelogs.apply_upserts, "temp_changes"),
        (readings.upsert_latest, "sensor_readings"),
    ],
)
def test_upsert_is_idempotent_on_replay(spark, dirty_dir, tmp_path, job, table):
    job_args = (
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        str(dirty_dir / "sensor_snapshot.parquet"),
    )
    rows = dirty_tables.generate_table_rows(table)
    dirty_tables.deliver(tmp_path / "in", table, rows)
    rows_before_replay = collect_rows(job(*job_args))
    dirty_tables.deliver(tmp_path / "in", table, rows[:200])
    assert_rows_equal(job(*job_args), rows_before_replay, tolerance=0)


def test_delete_matches_inserted_mean_exactly(spark, tmp_path):
    """Readings very close to the mean shift it without emitting a change, and huge ones cause rounding in the sums."""
    values = [
        "20.5",
        "20.5000000001",
        "20.4999999997",
        "0.1",
        "1.7e20",
        "0.333333333333",
        "-1.7e20",
        "3e15",
    ] * 6
    for lines in dirty_tables.split_into_parts([f"a,1,{value}" for value in values], 2):
        add_text_file(tmp_path / "in", lines)
    changes_df = sensor_streams.track_means(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), pace=Pace(files_per_batch=1)
    )
    assert (
        len(
            _apply_changelog(
                changes_df.orderBy("line_id", "step")
                .select("is_add", "id", "avg_temp")
                .collect()
            )
        )
        == 1
    )
    assert changes_df.filter("line_id IN (2, 3)").isEmpty()


STATEMENTS = {
    "grows": ("SELECT seq, id FROM readings WHERE temperature > 30", False),
    "distinct": ("SELECT DISTINCT id FROM readings", False),
    "groups leave": (
        "SELECT id, count(*) AS n FROM readings GROUP BY id HAVING count(*) % 2 = 0",
        True,
    ),
    "top groups": (
        "SELECT id, count(*) AS n FROM readings WHERE id IS NOT NULL GROUP BY id ORDER BY n DESC, id LIMIT 3",
        True,
    ),
    "by keys": ("SELECT id, max(seq) AS last_seq FROM readings GROUP BY id", True),
    "by a hidden key": (
        "SELECT count(*) AS n FROM readings r GROUP BY r.id, seq % 2 HAVING n < 12",
        True,
    ),
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_applied_changelog_matches_batch_result(
    request, side_by_side, dirty_dir, tmp_path_factory, name
):
    def check(session, name):
        statement, has_deletes = STATEMENTS[name]
        work_dir = (
            tmp_path_factory.getbasetemp() / "statements" / name.replace(" ", "-")
        )
        for rows in dirty_tables.split_into_parts(
            dirty_tables.generate_table_rows("sensor_readings"), 2
        ):
            dirty_tables.deliver(work_dir / "in", "sensor_readings", rows)
            changes_df = statements.run_sql(
                session, str(work_dir / "in"), str(work_dir / "out"), statement
            )
            delete_last_commit(work_dir / "out")
        ordered_changes = (
            changes_df.orderBy("batch", "step").drop("batch", "step").collect()
        )
        assert _apply_changelog(ordered_changes) == Counter(
            collect_rows(
                run_sql(dirty_dir, statement.replace("readings", "sensor_readings"))
            )
        )
        assert any(not row.is_add for row in ordered_changes) == has_deletes

    side_by_side(request.node, check)
