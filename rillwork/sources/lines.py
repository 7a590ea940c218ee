"""Read lines of text from text files, a socket, or a Parquet table ``(line_id, [file_name,] line)``.

Files and sockets have no line ids. ``assign_line_ids`` assigns them in arrival order: by file
modification time, then by file name, then by position within the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillwork.operators.scans import so_far
from rillwork.sources.tables import (
    LINES_SCHEMA,
    file_stream_reader,
    read_parquet,
    stream_parquet,
    to_streaming_path,
)

INPUT_FORMATS = ("parquet", "text")

# Columns that identify a block (a file split read by one task). Sorting by them gives arrival order.
_BLOCK_KEY_COLS = ("_modified", "file_name", "_block_start")

BLOCK_END_COL = "_ends_block"


def _is_text_format(input_format: str) -> bool:
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"input_format must be one of {INPUT_FORMATS}, not {input_format!r}"
        )
    return input_format == "text"


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.unix_micros("_metadata.file_modification_time").alias("_modified"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block_start"),
        F.make_valid_utf8("value").alias("line"),
    )


def read_lines(
    spark: SparkSession, path: str, input_format: str = "parquet"
) -> DataFrame:
    return (
        _with_file_metadata(spark.read.text(path))
        if _is_text_format(input_format)
        else read_parquet(spark, path, LINES_SCHEMA)
    )


def stream_lines(
    spark: SparkSession,
    path: str,
    input_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    if _is_text_format(input_format):
        return _with_file_metadata(
            file_stream_reader(spark, files_per_batch).text(
                to_streaming_path(spark, path)
            )
        )
    return stream_parquet(spark, path, LINES_SCHEMA, files_per_batch)


def socket_options(host: str, port: int) -> dict[str, str]:
    if not host or not 0 < port < 65_536:
        raise ValueError(f"not a host and port: {host!r}, {port!r}")
    # With multiple partitions, Spark would distribute the lines round-robin and lose their order.
    return {"host": host, "port": str(port), "numPartitions": "1"}


def from_connection(socket_df: DataFrame, name: str) -> DataFrame:
    """Convert one connection's ``value`` column to lines with block keys. Rows must be ordered across partitions."""
    block_key_exprs = (F.lit(0), F.lit(name), F.spark_partition_id())
    return socket_df.select(
        *[expr.alias(column) for expr, column in zip(block_key_exprs, _BLOCK_KEY_COLS)],
        F.col("value").alias("line"),
    )


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP connection. Sockets are not replayable, so the stream can't be resumed."""
    socket_df = (
        spark.readStream.format("socket").options(**socket_options(host, port)).load()
    )
    return from_connection(socket_df, f"{host}:{port}")


def has_line_ids(lines_df: DataFrame) -> bool:
    return "line_id" in lines_df.columns


def assign_line_ids(
    lines_df: DataFrame, after: int = 0, mark_ends: bool = False
) -> DataFrame:
    """Return ``(line_id, file_name, line)`` with ids starting at ``after + 1``, or the input if it already has ids.

    Each block is read by one task, so its lines have consecutive row ids. A first pass computes each
    block's size and first row id. The result is safe to broadcast: it has one row per split in Spark's
    file listing, which the driver already holds. The lines themselves are never shuffled.
    When ids are assigned, ``mark_ends`` adds ``BLOCK_END_COL``, which is true for the last line of each block.
    """
    if has_line_ids(lines_df):
        return lines_df
    indexed_df = lines_df.withColumn("_read", F.monotonically_increasing_id())
    block_stats_df = indexed_df.groupBy(*_BLOCK_KEY_COLS).agg(
        F.count("*").alias("_size"), F.min("_read").alias("_first")
    )
    preceding_line_id = (
        F.sum("_size").over(so_far(Window.orderBy(*_BLOCK_KEY_COLS)))
        - F.col("_size")
        + after
    )
    offsets_df = block_stats_df.select(
        *_BLOCK_KEY_COLS,
        (preceding_line_id + 1 - F.col("_first")).alias("_shift"),
        F.expr("_first + _size AS _end"),
    )
    select_exprs = [
        "_read + _shift AS line_id",
        "file_name",
        "line",
        *[f"_read + 1 = _end AS {BLOCK_END_COL}"] * mark_ends,
    ]
    return indexed_df.join(F.broadcast(offsets_df), list(_BLOCK_KEY_COLS)).selectExpr(
        *select_exprs
    )
