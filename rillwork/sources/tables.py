"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rillwork.sinks.folders import Folder

READINGS_SCHEMA = "seq BIGINT, id STRING, epoch_s BIGINT, temperature DOUBLE"
CHANGES_SCHEMA = "seq BIGINT, is_add BOOLEAN, id STRING, temperature DOUBLE"
SNAPSHOT_SCHEMA = "id STRING, epoch_s BIGINT, temperature DOUBLE"
LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"
SENT_LINES_SCHEMA = "line_id BIGINT, sender STRING, sent_at TIMESTAMP, line STRING"
RECORDS_SCHEMA = "msg_offset BIGINT, topic STRING, partition_no BIGINT, produced_at TIMESTAMP, msg_key BINARY, msg_value BINARY"

# By default, Spark skips files over a week older than the newest one. Raise the limit so none are skipped.
_MAX_FILE_AGE = "36500d"


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def to_streaming_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a matching glob, since Spark can only stream directories and globs."""
    if not Folder(spark, path).is_file():
        return str(path)
    parent_dir, separator, file_name = str(path).rpartition("/")
    return (
        parent_dir
        + separator
        + "{"
        + re.sub(r"([\\{}\[\]*?,])", r"\\\1", file_name)
        + "}"
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a file or directory, oldest file first. Without ``schema``, a file must exist to infer it from."""
    schema = schema or spark.read.parquet(path).schema
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(to_streaming_path(spark, path))
    )
