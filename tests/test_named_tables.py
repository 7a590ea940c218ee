"""Tests for CSV tables that SQL statements and readers access by name."""

from __future__ import annotations

import uuid
from functools import partial

import pytest
from pyspark.errors import PySparkException

from rillwork.jobs.inserts import run_inserts
from rillwork.sinks.csv import SchemaMismatchError
from rillwork.sinks.folders import Folder
from rillwork.sinks.named import NamedCsvTable
from tests import dirty_tables
from tests.comparing import assert_rows_equal
from tests.streams import delete_last_commit

SCHEMA = "id STRING, temperature DOUBLE"
OLD = [("a", 1.0), ("", 2.0), (None, None)]
NEW = [("b", 3.0), ("c,\n", 4.0)]


@pytest.fixture
def name() -> str:
    return f"table_{uuid.uuid4().hex}"


@pytest.fixture
def table(spark, tmp_path, name) -> NamedCsvTable:
    table = NamedCsvTable(spark, name, str(tmp_path / "a table"), SCHEMA)
    table.insert(spark.createDataFrame(OLD, SCHEMA))
    return table


@pytest.fixture
def run(spark, tmp_path, name):
    dirty_tables.deliver(
        tmp_path / "in", "sensor_readings", [(1, "x", 0, 5.0), (2, "y", 0, 6.0)]
    )
    job = partial(
        run_inserts, spark, str(tmp_path / "in"), str(tmp_path / "out"), name, SCHEMA
    )
    return lambda *templates, **options: job(
        [sql.format(name) for sql in templates], str(tmp_path / "a table"), **options
    )


def test_replace_is_atomic_for_readers(spark, table, monkeypatch):
    snapshots, original_publish = [], Folder.publish

    def capture_snapshot():
        snapshots.append(
            {tuple(row) for row in spark.newSession().table(table.name).collect()}
        )

    def publish_with_snapshots(folder, entry, write):
        published = original_publish(
            folder, entry, lambda location: (write(location), capture_snapshot())
        )
        capture_snapshot()
        return published

    in_flight_df = spark.table(table.name)
    monkeypatch.setattr(Folder, "publish", publish_with_snapshots)
    table.insert(spark.createDataFrame(NEW, SCHEMA), "replace")
    capture_snapshot()
    assert snapshots == [set(OLD), set(OLD), set(NEW)]
    assert_rows_equal(in_flight_df, OLD)


@pytest.mark.parametrize("if_exists", ["replace", "append"])
def test_failed_insert_leaves_table_unchanged(spark, tmp_path, table, if_exists):
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "'new'", "if(id < 7, 1D, raise_error('made up for the test'))"
    )
    with pytest.raises(PySparkException):
        table.insert(failing_df, if_exists)
    assert_rows_equal(
        NamedCsvTable(
            spark.newSession(), table.name, str(tmp_path / "a table"), SCHEMA
        ).read(),
        OLD,
    )


def test_redeclaring_table_completes_interrupted_replace(
    spark, tmp_path, table, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(NamedCsvTable, "_point_to_newest", lambda self: None)
        table.insert(spark.createDataFrame(NEW, SCHEMA), "replace")
    assert_rows_equal(table.read(), OLD)
    assert_rows_equal(
        NamedCsvTable(spark, table.name, str(tmp_path / "a table"), SCHEMA).read(), NEW
    )


def test_native_insert_into_appends_to_table(spark, table):
    spark.createDataFrame(NEW + OLD, SCHEMA).write.insertInto(table.name)
    assert_rows_equal(spark.sql(f"SELECT * FROM {table.name}"), OLD + NEW + OLD)


def test_rejects_conflicting_names_data_and_schemas(spark, tmp_path, table):
    spark.range(1).createTempView(f"{table.name}_view")
    with pytest.raises(FileExistsError):
        NamedCsvTable(spark, f"{table.name}_view", str(tmp_path / "new"), SCHEMA)
    with pytest.raises(FileExistsError):
        NamedCsvTable(spark, f"{table.name}_2", str(tmp_path), SCHEMA)
    with pytest.raises(SchemaMismatchError):
        NamedCsvTable(
            spark,
            f"{table.name}_2",
            str(tmp_path / "a table"),
            "id STRING, temperature INT",
        )
    with pytest.raises(FileExistsError):
        table.insert(spark.createDataFrame(NEW, SCHEMA))


@pytest.mark.parametrize(
    ("statement", "refusal"),
    [
        ("INSERT INTO {} SELECT temperature, id FROM readings", SchemaMismatchError),
        (
            "INSERT OVERWRITE {} SELECT seq, temperature FROM stored_readings",
            SchemaMismatchError,
        ),
        (
            "INSERT INTO {} BY NAME SELECT id, epoch_s FROM readings",
            SchemaMismatchError,
        ),
    ],
)
def test_schema_mismatch_prevents_all_statements_from_running(
    table, run, statement, refusal
):
    with pytest.raises(refusal):
        run("INSERT INTO {} VALUES ('fits', 0D)", statement, append=True)
    assert_rows_equal(table.read(), OLD)


def test_non_empty_table_requires_append_mode(table, run):
    statement = "WITH few AS (SELECT * FROM readings WHERE seq = 1) INSERT INTO {} (temperature) SELECT 7D FROM few"
    with pytest.raises(FileExistsError):
        run(statement)
    assert_rows_equal(run(statement, append=True), [*OLD, (None, 7.0)])


def test_resume_applies_each_statement_and_batch_exactly_once(tmp_path, run):
    statements = (
        "INSERT INTO {} SELECT id, temperature FROM readings",
        "INSERT OVERWRITE {0} SELECT id, 10 * temperature FROM {0}",
        "INSERT INTO {} BY NAME SELECT 0D AS temperature, 'last' AS ID",
    )

    def simulate_interrupt(statement_number):
        if statement_number == 2:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        run(*statements, after_each=simulate_interrupt)
    delete_last_commit(tmp_path / "out/statement-1")
    dirty_tables.deliver(tmp_path / "in", "sensor_readings", [(3, "z", 0, 7.0)])
    for _ in range(2):
        assert_rows_equal(
            run(*statements), [("x", 50.0), ("y", 60.0), ("z", 7.0), ("last", 0.0)]
        )
