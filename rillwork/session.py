"""SparkSession setup and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "rillwork") -> SparkSession:
    """Get or create a SparkSession for the CLI. Master, memory and parallelism are set at submit time."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors and survive executor loss.

    It must be configured explicitly on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillwork-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/rillwork/{label}-{uuid.uuid4().hex}"
