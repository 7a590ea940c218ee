"""Test how many passes aggregate statements make over a micro-batch and which columns they cache."""

from __future__ import annotations

import math
from functools import partial

import pytest

from rillwork.jobs.statements import run_sql_on_table
from rillwork.operators.scans import Scanner
from rillwork.streaming.runner import MicroBatch, OutOfOrderInput, Pace
from tests.comparing import assert_rows_equal
from tests.dirty_tables import deliver

# Synthetic data: rows that must be filtered out before a division, a duplicate, and larger magnitudes in a later batch.
BATCHES = [
    [
        (1, "a", 2, 0.1),
        (2, None, 0, 5.0),
        (3, "b", 0, 1e300),
        (4, "a", 2, None),
        (5, "a", 2, 0.1),
        (6, "a", None, 1.0),
    ],
    [],
    [(7, "a", 1, 1e30), (8, "a", 1, -1e30)],
]
VALUES_BY_SEQ = {1: 0.05, 5: 0.05, 7: 1e30, 8: -1e30}
EXPECTED_TOTALS = [
    (
        seq,
        math.fsum(
            value for value_seq, value in VALUES_BY_SEQ.items() if value_seq <= seq
        ),
    )
    for seq in VALUES_BY_SEQ
]


@pytest.fixture
def passes_for_bins(monkeypatch) -> list[str]:
    """Record the statements that made an extra pass over a batch just to compute the bins for their sums."""
    scanner_names, original_bins = [], Scanner.bins

    def spy_bins(scanner, df, values):
        if df is not None:
            scanner_names.append(scanner.name)
        return original_bins(scanner, df, values)

    monkeypatch.setattr(Scanner, "bins", spy_bins)
    return scanner_names


def _run(session, base_dir, batches: list[list[tuple]], **statements: str) -> dict:
    for rows in batches:
        deliver(base_dir / "in", "sensor_readings", rows)
    job = partial(
        run_sql_on_table,
        session,
        str(base_dir / "in"),
        str(base_dir / "out"),
        "readings",
        "seq",
    )
    outputs = job(statements, pace=Pace(files_per_batch=1))
    return {
        name: changes.filter("is_add").select("seq", "total")
        for name, changes in outputs.items()
    }


def test_count_pass_computes_bins_for_all_statements(spark, passes_for_bins, tmp_path):
    guarded = "SELECT sum(temperature / epoch_s) AS total FROM readings WHERE id = 'a' AND 4 / epoch_s BETWEEN 1 AND 9"
    other = "SELECT sum(temperature) AS total FROM readings WHERE id IS DISTINCT FROM 'a' GROUP BY id"
    totals = _run(spark, tmp_path, BATCHES, guarded=guarded, other=other)
    assert_rows_equal(totals["guarded"], EXPECTED_TOTALS, tolerance=0)
    assert_rows_equal(totals["other"], [(2, 5.0), (3, 1e300)], tolerance=0)
    assert passes_for_bins == []


def test_udfs_and_subqueries_only_evaluate_rows_matching_filter(spark, tmp_path):
    session = spark.newSession()
    session.udf.register("inverse", lambda x: 1 / x, "double")
    from_clause = "FROM readings WHERE id = 'a' AND epoch_s > 0"
    statements = {
        "function": f"SELECT sum(temperature * inverse(epoch_s)) AS total {from_clause}",
        "nested": f"SELECT sum(share) AS total FROM (SELECT temperature / epoch_s AS share {from_clause})",
        "listed": "SELECT sum(temperature / epoch_s) AS total FROM readings WHERE id IN (SELECT * FROM VALUES ('a'))",
    }
    for totals in _run(session, tmp_path, [sum(BATCHES, [])], **statements).values():
        assert_rows_equal(totals, EXPECTED_TOTALS, tolerance=0)


def test_out_of_order_row_raises_even_if_filtered_out(spark, tmp_path):
    statement = "SELECT sum(temperature) AS total FROM readings WHERE id IS NOT NULL"
    with pytest.raises(OutOfOrderInput):
        _run(
            spark,
            tmp_path,
            [[(5, "a", 0, 1.0)], [(4, None, 0, 1.0), (6, "a", 0, 1.0)]],
            sums=statement,
        )


def test_cached_batch_is_pruned_to_order_and_referenced_columns(
    spark, monkeypatch, tmp_path
):
    cached_dtypes, original_keep = [], MicroBatch.keep
    monkeypatch.setattr(
        MicroBatch,
        "keep",
        lambda batch, df: cached_dtypes.append(df.dtypes) or original_keep(batch, df),
    )
    totals = _run(
        spark,
        tmp_path,
        BATCHES,
        sums="SELECT sum(seq) AS total FROM readings GROUP BY id",
    )["sums"]
    assert_rows_equal(
        totals, [(1, 1), (2, 2), (3, 3), (4, 5), (5, 10), (6, 16), (7, 23), (8, 31)]
    )
    assert sorted(dtype for _, dtype in cached_dtypes[0]) == ["bigint", "string"]
