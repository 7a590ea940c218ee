from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rillwork.plans.slices import MIN_ROWS_SETTING
from tests import dirty_tables

_MAX_CONCURRENT_CASES = 6


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with tiny slices and Arrow batches, so a few hundred rows exercise the large-data code paths.

    A non-UTC time zone exposes any dependence on the session time zone.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
        .config(MIN_ROWS_SETTING, "8")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shared_tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("dirty")
    dirty_tables.write_all_tables(data_dir)
    return data_dir


@pytest.fixture(scope="module")
def side_by_side(request, spark) -> Iterator[Callable]:
    """Run all selected cases of a parametrized test concurrently, each in its own Spark session.

    Small Spark jobs spend most of their time waiting, so this greatly reduces the run time. The yielded
    function takes the test node and ``check(session, **parameters)``, and returns that case's result.
    """
    futures = {}
    with ThreadPoolExecutor(_MAX_CONCURRENT_CASES) as pool:

        def get_result(node, check: Callable):
            if node not in futures:
                for item in request.session.items:
                    if getattr(item, "function", None) is node.function:
                        futures[item] = pool.submit(
                            check, spark.newSession(), **item.callspec.params
                        )
            return futures[node].result()

        yield get_result
        pool.shutdown(cancel_futures=True)
