from __future__ import annotations

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="package")
def session(spark) -> SparkSession:
    """Create a session with few shuffle partitions for speed, and broadcast joins disabled to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    return session
