"""Test that a job with a selective filter caches only the readings it needs but numbers and validates every line."""

from __future__ import annotations

import pytest

from rillwork.jobs.sensor_streams import export_sensor
from rillwork.operators.parsing import InvalidLineError
from rillwork.sinks.tables import Table
from rillwork.streaming.runner import MicroBatch, Pace
from tests.comparing import assert_rows_equal
from tests.streams import add_text_file

FILLER_LINES = ["sensor_2,5,1.0"] * 500


def test_filtered_out_readings_are_numbered_but_not_cached(
    spark, tmp_path, monkeypatch
):
    cached_counts, original_keep = [], MicroBatch.keep

    def keep_spy(batch, df):
        cached_counts.append(original_keep(batch, df).count())
        return df

    monkeypatch.setattr(MicroBatch, "keep", keep_spy)
    for lines in (
        ["sensor_1,1,2.0", "short", *FILLER_LINES],
        FILLER_LINES,
        ["sensor_2,noon,1.0", "sensor_1,2,3.0"],
    ):
        add_text_file(tmp_path / "in", lines)
    exported_df = export_sensor(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", pace=Pace(files_per_batch=1)
    )
    assert_rows_equal(exported_df, [("sensor_1", 2.0), ("sensor_1", 3.0)])
    rejected_df = (
        Table(spark, f"{tmp_path}/out/rejected")
        .read()
        .select("line_id", "line", "status")
    )
    assert_rows_equal(
        rejected_df,
        [(2, "short", "too_few_fields"), (1003, "sensor_2,noon,1.0", "bad_epoch")],
    )
    assert cached_counts == [3, 1, 2]


def test_strict_mode_fails_on_invalid_line_from_filtered_out_sensor(spark, tmp_path):
    add_text_file(tmp_path / "in", ["sensor_1,1,2.0", "sensor_2,5,warm", *FILLER_LINES])
    with pytest.raises(InvalidLineError, match="line 2 "):
        export_sensor(spark, f"{tmp_path}/in", f"{tmp_path}/out", strict=True)
