"""Offset auditing and message deduplication for a topic.

Offsets are nearly contiguous, so each block of 64 is stored as a bitmap in a single long. This
reduces both shuffle size and consumer state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.plans.joins import join_on, union_by_name

POSITION_COLUMNS = ("partition_no", "msg_offset")
BLOCK_COLUMNS = ("partition_no", "block")


def _block() -> Column:
    return F.shiftright("msg_offset", 6)


def _offset_bitmask() -> Column:
    return F.expr("shiftleft(1L, cast(msg_offset & 63 AS INT))")


def audit_offsets(records: DataFrame) -> DataFrame:
    """Return each topic partition's offset range and its counts of distinct, redelivered, missing and null messages."""
    block_stats = records.groupBy("topic", "partition_no", _block()).agg(
        F.min("msg_offset").alias("_first"),
        F.max("msg_offset").alias("_last"),
        F.count("*").alias("_rows"),
        F.bit_count(F.bit_or(_offset_bitmask())).alias("_seen"),
        F.bit_count(
            F.bit_or(
                F.when(F.col("msg_value").isNull(), _offset_bitmask()).otherwise(0)
            )
        ).alias("_null"),
    )
    return block_stats.groupBy("topic", "partition_no").agg(
        F.min("_first").alias("first_offset"),
        F.max("_last").alias("last_offset"),
        F.sum("_seen").alias("messages"),
        (F.sum("_rows") - F.sum("_seen")).alias("redelivered"),
        (F.max("_last") - F.min("_first") - (F.sum("_seen") - 1)).alias("missing"),
        F.sum("_null").alias("null_values"),
    )


def to_offset_blocks(records: DataFrame) -> DataFrame:
    """Map each record to its partition, its offset block and a single-bit mask in ``seen``."""
    return records.select(
        "partition_no", _block().alias("block"), _offset_bitmask().alias("seen")
    )


def merge_seen_offsets(
    records: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    return (
        union_by_name(to_offset_blocks(records), previous)
        .groupBy(*BLOCK_COLUMNS)
        .agg(F.bit_or("seen").alias("seen"))
    )


def deduplicate_messages(
    records: DataFrame, seen_offsets: DataFrame | None = None
) -> DataFrame:
    """Return one row per partition and offset of a single topic, excluding those in ``seen_offsets``.

    Duplicates are combined map-side, before the shuffle.
    """
    messages = records.distinct()
    if seen_offsets is None:
        return messages
    joined = join_on(
        messages.withColumn("block", _block()), seen_offsets, BLOCK_COLUMNS, "left"
    )
    return joined.filter(
        F.coalesce("seen", F.lit(0)).bitwiseAND(_offset_bitmask()) == 0
    ).select(*records.columns)
