"""Tests for versioned Parquet, keyed and CSV tables."""

from __future__ import annotations

import math
import random

import pytest

from rillwork.session import SHARED_DIR_CONFIG_KEY, new_scratch_path
from rillwork.sinks.csv import CsvTable, SchemaMismatchError
from rillwork.sinks.tables import KeyedTable, Table, read_table
from tests.comparing import assert_rows_equal

SCHEMA = "id STRING, temperature DOUBLE"


def _list_version_dirs(table_dir) -> list[str]:
    return sorted(path.name for path in table_dir.iterdir() if "=" in path.name)


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.append(spark.range(2), 0) and not table.append(spark.range(9), 0)
    with pytest.raises(Exception, match="broken"):
        table.append(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken')) AS id"), 1
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.append(spark.range(5, 6), 1)
    assert_rows_equal(table.read(before=1), [(0,), (1,)])
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(0, 0), (1, 0), (5, 1)])


def test_replace_removes_only_stale_snapshots_from_same_writer(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(1), 0)
    table = Table(spark, str(tmp_path))
    for version in (1, 2, 3):
        table.replace(spark.range(version + 1), version)
    assert _list_version_dirs(tmp_path) == ["snapshot=0", "snapshot=2", "snapshot=3"]
    assert table.read().count() == 4


def test_upserts_across_multiple_compactions(spark, tmp_path):
    rng, expected = random.Random(0), {}
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_every=3)
    for version in range(8):
        changes = {
            key: [rng.random() for _ in range(rng.randint(0, 2))]
            for key in rng.sample(["a", "b", "", None], 2)
        }
        rows = [
            (key, value, not values)
            for key, values in changes.items()
            for value in values or [None]
        ]
        previous = expected
        expected = {**expected, **changes}
        table.upsert(
            spark.createDataFrame(rows, f"{SCHEMA}, gone BOOLEAN"),
            version,
            removed="gone",
        )
    assert _list_version_dirs(tmp_path) == [
        "batch=3",
        "batch=4",
        "batch=5",
        "batch=6",
        "batch=7",
        "snapshot=3",
        "snapshot=6",
    ]
    for rows, values_by_key in (
        (read_table(spark, str(tmp_path)), expected),
        (table.read(before=7), previous),
    ):
        assert_rows_equal(
            rows,
            [(key, value) for key, values in values_by_key.items() for value in values],
        )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(0)
    # Build synthetic ids from characters that CSV dialects treat specially.
    special_tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "\0",
        "﻿",
        "é",
        "😀",
        "N",
        "null",
        " ",
    ]
    ids = [
        None,
        "",
        *special_tokens,
        *[
            "".join(rng.choices(special_tokens, k=rng.randint(1, 5)))
            for _ in range(1500)
        ],
        "x" * 100_000,
    ]
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        2e23,
    ]
    rows = [(sensor_id, rng.choice(values)) for sensor_id in ids] + [
        (None, None),
        ("", None),
    ]
    table = CsvTable(spark, str(tmp_path / "table"), SCHEMA)
    table.insert(spark.createDataFrame(rows, SCHEMA))
    assert_rows_equal(table.read(), rows, tolerance=0)


@pytest.mark.parametrize("first", ["\ufeffmark", "#comment", None, ""])
def test_csv_preserves_special_values_at_start_of_file(spark, tmp_path, first):
    table = CsvTable(spark, str(tmp_path / "table"), SCHEMA)
    rows = [(first, None), (" ", None), (None, None), ("last", 1.0)]
    table.insert(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    assert_rows_equal(table.read(), rows)


def test_csv_rejects_single_column_schema_that_would_lose_nulls(spark, tmp_path):
    with pytest.raises(ValueError, match="two columns"):
        CsvTable(spark, str(tmp_path), "id STRING")


def test_csv_write_modes_on_existing_table(spark, tmp_path):
    (tmp_path / "older.csv").write_text("old,1.0\n")
    table = CsvTable(spark, str(tmp_path), SCHEMA)
    df = spark.createDataFrame([("new", 2.0)], SCHEMA)
    with pytest.raises(FileExistsError):
        table.insert(df)
    table.insert(df, "append")
    assert_rows_equal(table.read(), [("old", 1.0), ("new", 2.0)])
    assert_rows_equal(spark.read.csv(str(tmp_path)), [("old", "1.0"), ("new", "2.0")])
    for _ in range(2):
        table.insert(df, "replace")
        assert_rows_equal(table.read(), [("new", 2.0)])
        assert_rows_equal(spark.read.csv(str(tmp_path)), [("new", "2.0")])
    assert [path.read_text() for path in tmp_path.glob("_replaced/*/older.csv")] == [
        "old,1.0\n"
    ]


def test_failed_csv_replace_leaves_table_unchanged(spark, tmp_path):
    (tmp_path / "older.csv").write_text("old,1.0\n")
    with pytest.raises(Exception, match="broken"):
        failing_df = spark.range(1).selectExpr(
            "string(raise_error('broken')) AS id", "1D AS temperature"
        )
        CsvTable(spark, str(tmp_path), SCHEMA).insert(failing_df, "replace")
    assert_rows_equal(spark.read.csv(str(tmp_path)), [("old", "1.0")])


def test_csv_insert_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(SchemaMismatchError):
        CsvTable(spark, str(tmp_path / "table"), SCHEMA).insert(
            spark.createDataFrame([("a", 1)], "id STRING, temperature INT")
        )
    assert not (tmp_path / "table").exists()


def test_scratch_paths_are_unique_and_under_configured_dir(spark):
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(
        shared_dir or spark.sparkContext.getCheckpointDir()
    )
