"""Test each named query against the reference SQL statement defined in the same module."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import rillwork.queries
from rillwork.plans.slices import DEFAULT_MIN_ROWS, MIN_ROWS_SETTING
from tests import dirty_tables
from tests.comparing import assert_matches_sql


def _discover_queries() -> dict[str, tuple]:
    queries = {}
    for module_info in pkgutil.iter_modules(rillwork.queries.__path__):
        module = importlib.import_module(f"rillwork.queries.{module_info.name}")
        for name, query_fn in inspect.getmembers(module, inspect.isfunction):
            if (
                query_fn.__module__ == module.__name__
                and not name.startswith("_")
                and module_info.name != "inputs"
            ):
                queries[f"{module_info.name}.{name}"] = (
                    query_fn,
                    getattr(module, f"{name.upper()}_SQL", None),
                )
    return queries


QUERIES = _discover_queries()
WITH_SQL = [name for name, (_, reference_sql) in QUERIES.items() if reference_sql]

# JOB_QUERIES run end-to-end jobs; the excluded queries cover the individual operators those jobs are built from.
_SINGLE_OPERATOR_PREFIXES = ("basics.", "backfills.", "user_functions.", "frames.line_")
JOB_QUERIES = [
    name for name in QUERIES if not name.startswith(_SINGLE_OPERATOR_PREFIXES)
]


def _assert_query_matches_sql(session, name: str, data_dir) -> None:
    query_fn, reference_sql = QUERIES[name]
    assert_matches_sql(query_fn(session, str(data_dir)), data_dir, reference_sql)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_dirty_tables_with_hot_key(
    request, side_by_side, dirty_dir, name
):
    side_by_side(
        request.node,
        lambda session, name: _assert_query_matches_sql(session, name, dirty_dir),
    )


@pytest.mark.parametrize("name", [name for name in JOB_QUERIES if name in WITH_SQL])
def test_query_matches_sql_on_shared_tables(request, side_by_side, shared_tables, name):
    def check(session, name):
        session.conf.set(MIN_ROWS_SETTING, DEFAULT_MIN_ROWS)
        _assert_query_matches_sql(session, name, shared_tables / "sf0.001")

    side_by_side(request.node, check)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    dirty_tables.write_all_tables(data_dir, empty=True)
    return data_dir


@pytest.mark.parametrize("name", JOB_QUERIES)
def test_query_handles_empty_tables(request, side_by_side, empty_dir, name):
    def check(session, name):
        query_fn, reference_sql = QUERIES[name]
        if reference_sql:
            _assert_query_matches_sql(session, name, empty_dir)
        else:
            assert query_fn(session, str(empty_dir)).collect() == []

    side_by_side(request.node, check)
