"""Word counts. Words are matched exactly, with no case, punctuation or Unicode normalization."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.text import explode_split, words
from rillwork.operators.ranking import top_k
from rillwork.operators.scans import running, sums
from rillwork.plans.joins import union_by_name
from rillwork.plans.slices import SlicePlan


def count_tokens(lines_df: DataFrame, text_col: str = "line") -> DataFrame:
    """Count tokens split on single spaces, including empty tokens."""
    return (
        explode_split(lines_df, text_col, " ")
        .groupBy(F.col("piece").alias("word"))
        .agg(F.count("*").alias("cnt"))
    )


def word_counts(
    lines_df: DataFrame, text_col: str = "line", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each non-empty word per group."""
    words_df = lines_df.select(*group_cols, F.explode(words(text_col)).alias("word"))
    return words_df.groupBy(*group_cols, "word").agg(F.count("*").alias("cnt"))


def count_document_words(documents_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Compute each word's total count and document frequency over multi-line documents.

    Each document emits all its words followed by its distinct words, so one aggregation yields both counts.
    """
    exploded_df = documents_df.select(
        words(text_col, also_between="\r\n").alias("_words")
    ).selectExpr(
        "size(_words) AS _size",
        "posexplode(concat(_words, array_distinct(_words))) AS (_place, word)",
    )
    is_occurrence = F.col("_place") < F.col("_size")
    return exploded_df.groupBy("word").agg(
        F.count_if(is_occurrence).alias("cnt"), F.count_if(~is_occurrence).alias("docs")
    )


def get_top_words(
    lines_df: DataFrame, group_cols: Sequence[str], k: int, text_col: str = "line"
) -> DataFrame:
    """Return the ``k`` most frequent words per group, breaking ties by ascending byte order."""
    ranked_df = top_k(
        word_counts(lines_df, text_col, group_cols),
        group_cols,
        [F.desc("cnt"), F.asc("word")],
        k,
    )
    return ranked_df.select(*group_cols, "rank", "word", "cnt")


def explode_words(lines_df: DataFrame) -> DataFrame:
    """Explode each line into one row per word, with its 1-based position."""
    exploded_df = lines_df.select(
        "line_id", F.posexplode(words("line")).alias("pos", "word")
    )
    return exploded_df.withColumn("pos", F.col("pos") + 1)


def compute_running_word_counts(
    lines_df: DataFrame,
    totals_df: DataFrame | None = None,
    materialize_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute each word's running count at every occurrence, in ``line_id`` order.

    To continue from earlier lines, pass ``totals_df`` with each word's cumulative ``cnt``, including these lines.
    """
    words_df = materialize_fn(explode_words(lines_df))
    slices = SlicePlan.plan(words_df, ["word"], ["line_id", "pos"])
    count_scan = sums("cnt")
    seeds_df = None
    if totals_df is not None:
        decrements_df = words_df.selectExpr("word", "-1L AS cnt")
        seeds_df = materialize_fn(
            count_scan.summarise(
                union_by_name(totals_df, decrements_df), ["word"], ()
            ).filter("cnt > 0")
        )
    increments_df = words_df.withColumn("cnt", F.lit(1).cast("bigint"))
    return running(increments_df, slices, count_scan, seeds_df).select(
        "line_id", "pos", "word", "cnt"
    )


def update_lossy_counts(
    counts_df: DataFrame,
    summary_df: DataFrame | None,
    previous_total: int,
    total: int,
    bucket_width: int,
) -> DataFrame:
    """Merge new word counts into a lossy counting summary, pruning infrequent words.

    ``previous_total`` and ``total`` are the numbers of occurrences before and after ``counts_df``. Each
    word has ``cnt``, its occurrences since it was inserted, and ``missed``, an upper bound on earlier
    occurrences. A word is pruned when their sum is at most ``total / bucket_width``. This bounds the
    undercount by the same amount, and the summary holds O(bucket_width * log(total / bucket_width))
    words regardless of vocabulary size.
    """
    candidates_df = counts_df.withColumn(
        "missed", F.lit(previous_total // bucket_width).cast("bigint")
    )
    if summary_df is not None:
        grouped_by_word = candidates_df.unionByName(summary_df).groupBy("word")
        candidates_df = grouped_by_word.agg(
            F.sum("cnt").alias("cnt"), F.min("missed").alias("missed")
        )
    return candidates_df.filter(F.col("cnt") + F.col("missed") > total // bucket_width)
