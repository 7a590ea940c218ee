"""Exact prefix filter for dissimilar documents that land in the same bucket because they share a template.

Sort each set's shingles by ascending document frequency. If two sets are similar, both must have enough
shingles left from their first shared shingle onward (Xiao, Wang, Lin and Yu, 2008). Either that shingle is
rare, and the few sets containing it can be paired directly, or the smaller set consists almost entirely of
common shingles. A page whose unique content keeps it below the threshold meets neither condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillwork.llm.corpus import variant
from rillwork.llm.layout import stored
from rillwork.llm.minhash import JaccardSimilarity

_MAX_RARE_DOC_FREQ = 8
_SHINGLE_SET_SCHEMA = (
    "doc_id BIGINT, component BIGINT, variant INT, shingles ARRAY<BIGINT>"
)
_SET_COLUMNS = ("doc_id", "component", "variant", "size")


def _find_rare_shingles(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each set's common shingle count, ``n_common``, and the rare shingles it shares, rarest first."""
    distinct_texts = texts.select("doc_id", "component", "text").distinct()
    shingle_sets = distinct_texts.select(
        "doc_id", "component", variant(), "text"
    ).mapInArrow(similarity.shingle_sets, _SHINGLE_SET_SCHEMA)
    # Append a unique sentinel so that a set stays in the result even if all its shingles are common.
    shingle_col = F.explode(
        F.array_append("shingles", F.xxhash64("doc_id", "variant"))
    ).alias("shingle")
    postings = shingle_sets.withColumn("size", F.size("shingles").cast("long")).select(
        *_SET_COLUMNS, shingle_col
    )
    # The first few postings are enough to tell if a shingle is common, and Spark drops the rest before the shuffle.
    shingle_window = Window.partitionBy("shingle")
    ranked = postings.withColumn(
        "place", F.row_number().over(shingle_window.orderBy("doc_id"))
    )
    with_doc_freq = ranked.filter(F.col("place") <= _MAX_RARE_DOC_FREQ + 1).withColumn(
        "count", F.count("*").over(shingle_window)
    )
    return (
        with_doc_freq.filter(F.col("count") <= _MAX_RARE_DOC_FREQ)
        .groupBy(*_SET_COLUMNS)
        .agg(
            F.expr("size + 1 - count(*) AS n_common"),
            F.expr(
                "sort_array(collect_list(struct(count, shingle)) FILTER (WHERE count > 1)).shingle AS shared"
            ),
        )
    )


def generate_candidates(
    texts: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return candidate ``pair`` arrays of ids and components, and *leader* ids, for ``(doc_id, component, text)`` rows.

    A leader is a document with enough common shingles to match on those alone. Any two similar texts
    in different components either form a candidate pair or include a leader.
    """

    def max_match_size_sql(overlap: str) -> str:
        return (
            f"{100 + similarity.percent} * ({overlap}) div {similarity.percent} - size"
        )

    shingle_sets = stored(_find_rare_shingles(texts, similarity), "rare-shingles")
    prefixes = shingle_sets.selectExpr(
        *_SET_COLUMNS,
        "n_common + size(shared) AS n_shared",
        "posexplode(shared) AS (place, shingle)",
    )
    prefixes = prefixes.withColumn(
        "reach", F.expr(max_match_size_sql("n_shared - place"))
    )
    inverted_index = prefixes.filter(
        f"100 * reach >= {similarity.percent} * size"
    ).groupBy("shingle")
    inverted_index = inverted_index.agg(
        F.expr(
            "collect_list(struct(struct(doc_id, component) AS ids, size, reach)) AS holders"
        )
    )
    pairs = inverted_index.selectExpr("explode(holders) AS a", "holders").selectExpr(
        "a", "explode(holders) AS b"
    )
    pairs = pairs.filter(
        "a.ids.component < b.ids.component AND a.size <= b.reach AND b.size <= a.reach"
    )
    leaders = shingle_sets.filter(f"size <= {max_match_size_sql('n_common')}")
    return (
        pairs.selectExpr("array(a.ids, b.ids) AS pair").distinct(),
        leaders.select("doc_id").distinct(),
    )
