"""Exact deduplication by tree-merging sorted runs of digests. Uses only built-in Spark functions.

Texts are read once and never shuffled. Each input partition produces a run of distinct digests. Each
round merges ``fan_in`` adjacent runs into the first of them in digest order, as in a binomial tree.
A node therefore sees a digest at most ``fan_in`` times, regardless of how many duplicates a text
has. Each digest range has its own tree, so no single root holds all digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillwork.llm.corpus import WHITESPACE_CHARS, select_texts
from rillwork.llm.layout import group_count, salted_join, stored

# Matches any whitespace sequence except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"


def _merge_round(runs: DataFrame, stride: int) -> DataFrame:
    """Merge runs whose numbers round down to the same multiple of ``stride``, keeping the smallest id per digest."""
    run_window = Window.partitionBy("digest_range", "run").orderBy("digest")
    digest_window = run_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        runs.withColumn("run", F.col("run") - F.col("run") % stride)
        .select(
            "digest_range",
            "run",
            "digest",
            F.min("keep_id").over(digest_window).alias("keep_id"),
            F.sum("group_size").over(digest_window).alias("group_size"),
            F.lag("digest")
            .over(run_window)
            .eqNullSafe(F.col("digest"))
            .alias("follows_equal"),
        )
        .filter(~F.col("follows_equal"))
        .drop("follows_equal")
    )


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 16, carried: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and any ``carried`` columns per row.

    Texts are duplicates if they are identical after collapsing each ASCII whitespace sequence to one
    space. ``keep_id`` is the smallest id in a duplicate group. At every level of the tree, two entries
    are merged only if both their full SHA-256 digests and their byte lengths match.

    A null text is treated as empty, and rows with a null id are dropped. Duplicate rows each count
    towards ``group_size`` and get the same result. Long texts are hashed in full, and other columns
    are ignored. Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    normalized = select_texts(docs, *carried).withColumn(
        "text", F.regexp_replace("text", _IRREGULAR_WHITESPACE, " ")
    )
    digest = F.unhex(
        F.concat(F.sha2("text", 256), F.lpad(F.hex(F.octet_length("text")), 8, "0"))
    )
    doc_digests = normalized.select(
        "doc_id", *carried, digest.alias("digest"), F.spark_partition_id().alias("run")
    )
    doc_digests = stored(doc_digests, "digests")

    digest_prefix = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    runs = doc_digests.groupBy("run", "digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    runs = runs.withColumn(
        "digest_range", F.shiftright(digest_prefix * group_count(docs.sparkSession), 32)
    )
    last_run = doc_digests.agg(F.max("run")).first()[0] or 0
    stride = fan_in
    runs = _merge_round(runs, stride)
    while stride <= last_run:
        stride *= fan_in
        runs = _merge_round(runs, stride)

    duplicate_groups = stored(
        runs.filter("group_size > 1").select("digest", "keep_id", "group_size"),
        "copies",
    )
    joined = salted_join(
        doc_digests,
        duplicate_groups,
        "digest",
        ["doc_id"],
        "left",
        duplicate_groups.select("digest", "group_size"),
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"),
        F.lower(F.hex(F.substring("digest", 1, 32))).alias("text_sha256"),
        *carried,
    )
