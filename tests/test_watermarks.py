"""Test sort-based and broadcast-based late row detection against a reference watermark loop."""

from __future__ import annotations

import pytest

from rillwork.operators.watermarks import MAX_BROADCAST_TIMES_SETTING, LatenessSplit
from rillwork.queries import frames, sensor_lines, windows
from tests import brute_force, dirty_tables
from tests.comparing import assert_matches_sql, assert_rows_equal

ROWS = [
    (seq, event_time)
    for seq, _, event_time, _ in dirty_tables.generate_table_rows("sensor_readings")
    if brute_force.is_valid_epoch(event_time)
]


@pytest.mark.parametrize(
    "limit", [0, 10**6], ids=["all rows sorted", "seconds broadcast"]
)
@pytest.mark.parametrize(
    ("delay_s", "before"), [(0, None), (1, None), (20, dirty_tables.START_S + 900)]
)
def test_splits_on_time_and_late_rows(request, side_by_side, limit, delay_s, before):
    def check(session, limit, delay_s, before):
        session.conf.set(MAX_BROADCAST_TIMES_SETTING, limit)
        split = LatenessSplit(
            session.createDataFrame(ROWS, "seq BIGINT, epoch_s BIGINT"),
            "seq",
            delay_s,
            before,
        )
        on_time, late, max_event_time = [], [], before
        for seq, event_time in ROWS:
            if max_event_time is not None and event_time < max_event_time - delay_s:
                late.append((seq, event_time, max_event_time - delay_s))
            else:
                on_time.append((seq, event_time))
            max_event_time = (
                event_time
                if max_event_time is None
                else max(max_event_time, event_time)
            )
        assert_rows_equal(split.on_time, on_time)
        assert_rows_equal(split.late, late)
        for size_s in (1, 10, 600):
            late_in_open_windows = [
                (seq, event_time)
                for seq, event_time, watermark in late
                if (event_time // size_s + 1) * size_s > watermark
            ]
            assert_rows_equal(
                split.in_open_windows(size_s), on_time + late_in_open_windows
            )
        assert (
            "BroadcastHashJoin"
            in split.on_time._jdf.queryExecution().executedPlan().toString()
        ) == (limit > 0)

    side_by_side(request.node, check)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (sensor_lines.event_time_windows, sensor_lines.EVENT_TIME_WINDOWS_SQL),
        (frames.streamed_minute_means, frames.STREAMED_MINUTE_MEANS_SQL),
        (windows.losses_per_delay, windows.LOSSES_PER_DELAY_SQL),
    ],
    ids=["windows", "frames", "losses"],
)
def test_queries_match_sql_when_broadcast_limit_is_exceeded(
    request, side_by_side, dirty_dir, query, statement
):
    def check(session, query, statement):
        session.conf.set(MAX_BROADCAST_TIMES_SETTING, 0)
        assert_matches_sql(query(session, str(dirty_dir)), dirty_dir, statement)

    side_by_side(request.node, check)
