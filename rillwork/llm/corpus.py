"""Document schema and helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted
from rillwork.llm.layout import bitmap_semi_join, stored, bitmap_anti_join

# The six ASCII whitespace characters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def select_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any ``extra_columns``.

    A null text becomes the empty string. Rows with a null id can't be referenced and are dropped. All
    other columns are dropped here, so their names never collide with an operator's own columns.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_columns,
    )


def variant() -> Column:
    """Return a text hash that distinguishes rows with the same id when results are joined back to the input."""
    return F.hash("text").alias("variant")


def filter_documents(docs: DataFrame, classify: Callable[..., DataFrame]) -> DataFrame:
    """Return the deduplicated rows of ``docs`` that ``classify(texts, carried=...)`` marks as ``kept``.

    Rows are identified by id and text. Those that a bitmap prefilter shows to be kept and unique skip the shuffle.
    """
    row_struct = F.struct(*map(quoted, docs.columns)).alias("row")
    rows = select_texts(docs, row_struct).select("doc_id", variant(), "row")
    key_columns = ["doc_id", "variant"]
    decisions = classify(
        select_texts(docs).select("*", variant()), carried=["variant"]
    ).groupBy(*key_columns)
    decisions = decisions.agg(F.max("kept").alias("kept"), F.count("*").alias("copies"))
    flagged = stored(decisions.filter("NOT kept OR copies > 1"), "doubtful-rows")
    verified = bitmap_semi_join(rows, flagged, "doc_id").join(
        flagged.filter("NOT kept"), key_columns, "anti"
    )
    verified = (
        verified.withColumn("text", F.col("row.text"))
        .dropDuplicates([*key_columns, "text"])
        .drop("text")
    )
    return (
        bitmap_anti_join(rows, flagged, "doc_id").unionByName(verified).select("row.*")
    )
