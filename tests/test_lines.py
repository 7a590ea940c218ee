"""Tests for parsing, line ID assignment and loading of raw lines. The malformed lines are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from rillwork.jobs import loads, sensor_streams
from rillwork.operators.parsing import InvalidLineError, check_lines, parse_lines
from rillwork.sinks.tables import read_table
from rillwork.sources.csv import register_csv_view
from rillwork.sources.lines import (
    from_connection,
    assign_line_ids,
    read_lines,
    socket_options,
    stream_lines,
)
from tests.comparing import assert_rows_equal
from tests.streams import add_text_file

VALID_LINES = {
    "a,1,2.0,extra": ("a", 1, 2.0),
    ' "q" ,+007, -.5e1 ': (' "q" ', 7, -5.0),
    ",-9223372036854775808,5.": ("", -(2**63), 5.0),
    "a,1,21,5": ("a", 1, 21.0),
    "a,1,1e-999": ("a", 1, 0.0),
}
INVALID_LINES = {
    "no_value": [None],
    "too_few_fields": ["", "a,1", "a;1;2"],
    "bad_epoch": [
        "id,epoch_s,temperature",
        ",,",
        "a,1.0,2",
        "a, 1,2",
        "a,9223372036854775808,2",
        "a,1\n,2",
        "a,١,2",
    ],
    "bad_temperature": [
        "a,1,",
        "a,1,.",
        "a,1,NaN",
        "a,1,Infinity",
        "a,1,1e999",
        "a,1,2d",
        "a,1,0x1p3",
        "a,1,\t2",
        "a,1,2\n",
        "a,1," + "9" * 50_000 + "x",
    ],
}


def _make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line STRING")


def test_check_lines_assigns_validation_status(spark):
    expected = [(line, *reading, "ok") for line, reading in VALID_LINES.items()]
    expected += [
        (line, None, None, None, status)
        for status, lines in INVALID_LINES.items()
        for line in lines
    ]
    assert_rows_equal(
        check_lines(_make_lines_df(spark, [row[0] for row in expected])), expected
    )


def test_validation_covers_unselected_columns(spark):
    lines_df = _make_lines_df(spark, ["a,1,2", "b,1,warm"])
    assert_rows_equal(parse_lines(lines_df).select("id"), [("a",)])
    with pytest.raises(PySparkException, match="bad_temperature: b,1,warm"):
        parse_lines(lines_df, strict=True).filter("id = 'a'").select("id").collect()


def test_csv_view_supports_custom_schema_in_batch_and_streaming(spark, tmp_path):
    add_text_file(tmp_path, ["3,x", "300,too large", "y,4"])
    register_csv_view(
        read_lines(spark, str(tmp_path), "text"),
        "small_numbers",
        "n TINYINT, label STRING",
    )
    assert_rows_equal(spark.table("small_numbers"), [(3, "x")])
    register_csv_view(
        stream_lines(spark, str(tmp_path), "text"),
        "arriving_numbers",
        "n TINYINT, label STRING",
    )
    assert spark.table("arriving_numbers").isStreaming


def test_line_ids_are_sequential_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = [f"line {number}" for number in range(1, 201)]
    add_text_file(tmp_path, lines[:150], "z-older.txt")
    add_text_file(tmp_path, lines[150:], "a-newer.txt")
    numbered_df = assign_line_ids(
        read_lines(session, str(tmp_path), "text"), after=1000
    )
    assert_rows_equal(
        numbered_df.select("line_id", "line"), list(enumerate(lines, start=1001))
    )


def test_socket_lines_preserve_order(spark):
    received_df = spark.range(1, 50, numPartitions=3).selectExpr("string(id) AS value")
    assert all(
        str(row.line_id) == row.line
        for row in assign_line_ids(from_connection(received_df, "host:1")).collect()
    )
    assert socket_options("host", 9999) == {
        "host": "host",
        "port": "9999",
        "numPartitions": "1",
    }
    with pytest.raises(ValueError):
        socket_options("", 9999)


def test_strict_stream_fails_before_writing_and_resumes_in_permissive_mode(
    spark, tmp_path
):
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    add_text_file(tmp_path / "in", ["a,1,2"])
    sensor_streams.load_readings(spark, source, output, strict=True)
    add_text_file(tmp_path / "in", ["b,1,2", "c,1"])
    with pytest.raises(InvalidLineError, match="line 3 .*too_few_fields"):
        sensor_streams.load_readings(spark, source, output, strict=True)
    assert_rows_equal(read_table(spark, f"{output}/readings"), [(1, "a", 1, 2.0)])

    assert_rows_equal(
        sensor_streams.load_readings(spark, source, output),
        [(1, "a", 1, 2.0), (2, "b", 1, 2.0)],
    )
    assert_rows_equal(
        read_table(spark, f"{output}/rejected").select("line_id", "line", "status"),
        [(3, "c,1", "too_few_fields")],
    )
    assert spark.table("readings").isStreaming


def test_select_from_csv_quarantines_invalid_lines(spark, tmp_path):
    add_text_file(tmp_path / "in", ["a,1,2", ",1,2", "b,x,2"])
    assert_rows_equal(
        loads.select_from_csv(spark, str(tmp_path / "in"), str(tmp_path / "out")),
        [("a",), ("",)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "rejected")).select("line", "status"),
        [("b,x,2", "bad_epoch")],
    )
    with pytest.raises(PySparkException, match="bad_epoch"):
        loads.select_from_csv(
            spark, str(tmp_path / "in"), str(tmp_path / "strict"), strict=True
        )


def test_rerun_loads_only_new_valid_files(spark, tmp_path):
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")

    def run_load():
        report_df = loads.load_clean_files(spark, source, output)
        return report_df.selectExpr(
            "substring_index(file_name, '/', -1)",
            "bad_lines",
            "first_bad_line_id",
            "rows_loaded",
        ).collect()

    add_text_file(tmp_path / "in", ["a,1,2"] * 30, "clean.txt")
    add_text_file(tmp_path / "in", ["a,1,2", "", "oops"], "dirty.txt")
    initial_report = [("clean.txt", 0, None, 30), ("dirty.txt", 2, 32, 0)]
    assert_rows_equal(run_load(), initial_report)
    assert_rows_equal(run_load(), initial_report)
    add_text_file(tmp_path / "in", ["b,1,2"], "later.txt")
    assert_rows_equal(run_load(), [*initial_report, ("later.txt", 0, None, 1)])
    assert read_table(spark, f"{output}/readings").count() == 31
    add_text_file(tmp_path / "in", ["b,1,2", "oops"], "later.txt")
    with pytest.raises(ValueError, match="later.txt has changed"):
        run_load()
