"""Spot signatures (Theobald, Siddharth and Paepcke, 2008). Only built-in functions are used.

Common words are frequent in running prose and rare in menus, lists and advertisements. A signature
is such a word and the chain of content words after it, so a document's set of signatures describes
its prose and overlooks what frames it. Sets whose lengths are far apart can't be alike, which is
why matching works within classes of set length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.llm.corpus import select_texts
from rillwork.llm.layout import let, salted_join, stored

# Articles, auxiliaries, prepositions and conjunctions of English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an the and or of to in on at by for from with as that this it is are was were be been has have had will can
    der die das den dem des ein eine und zu von mit auf für im ist sind sich nicht
    le la les un une du de et ou en à dans pour sur que qui est sont
    el los las una y del por con para es se no
    """.split())

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSigs:
    """A signature is one of ``anchors`` and then ``chain`` content words, every ``distance``-th one."""

    anchors: Sequence[str] = STOP_WORDS
    chain: int = 2
    distance: int = 1

    def signatures(self, text: Column) -> Column:
        """The distinct signatures of a text as ascending 32-bit hashes.

        Words are runs of letters and digits, in lower case. A chain is cut short by the end of the
        text. In a text without an anchor, a chain starts at every word. A null text, or one without
        words, has no signatures.
        """

        def of_words(words: Column) -> Column:
            places = F.transform(
                words, lambda word, place: F.when(word.isin(*self.anchors), place)
            )
            content = F.filter(words, lambda word: ~word.isin(*self.anchors))
            return let(
                content,
                lambda content: let(
                    F.array_compact(places), lambda at: chains(words, content, at)
                ),
            )

        def chains(words: Column, content: Column, spots: Column) -> Column:
            def signature(anchor: Column, following: Column) -> Column:
                links = [
                    F.get(content, following + (link + 1) * self.distance - 1)
                    for link in range(self.chain)
                ]
                return F.hash(anchor, *links)

            # The words ahead of the n-th anchor, less n, are the content words ahead of it.
            anchored = F.transform(
                spots, lambda place, n: signature(words[place], place - n)
            )
            unanchored = F.transform(
                content, lambda word, place: signature(word, place + 1)
            )
            return F.when(F.size(spots) > 0, anchored).otherwise(unanchored)

        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
        )
        return F.sort_array(F.array_distinct(let(words, of_words)))


def to_fingerprint(signatures: Column) -> Column:
    """The signatures as one string. Equal texts have equal fingerprints."""
    return F.array_join(signatures.cast("array<string>"), ",")


def likeness(one: Column, other: Column, at_least: float = 0.0) -> Column:
    """The Jaccard similarity of two sets of signatures. Two empty sets are alike.

    Where the two lengths alone keep it below ``at_least``, the sets aren't compared and the result is 0.
    """
    smaller = F.least(F.size(one), F.size(other))
    larger = F.greatest(F.size(one), F.size(other))
    jaccard = let(
        F.size(F.array_intersect(one, other)),
        lambda common: common / (smaller + larger - common),
    )
    return (
        F.when(larger == 0, 1.0)
        .when((smaller == 0) | (smaller / larger < at_least), 0.0)
        .otherwise(jaccard)
    )


def length_bucket(size: Column, threshold: float) -> Column:
    """Classes so wide that two sets can reach ``threshold`` only in the same class or in neighbouring ones."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / (1e-6 - math.log(threshold)))


def fingerprint_documents(docs: DataFrame, spots: SpotSigs = SpotSigs()) -> DataFrame:
    """Per row: ``doc_id``, its ``signatures`` and its ``fingerprint``.

    A null text has the empty fingerprint, a row without an id is left out, and a repeated row is
    answered each time. A very long text is read whole, and other columns are ignored. An empty
    table gives no rows.
    """
    signed = select_texts(docs).select(
        "doc_id", spots.signatures(F.col("text")).alias("signatures")
    )
    return signed.withColumn("fingerprint", to_fingerprint(F.col("signatures")))


def match_fingerprints(
    queries: DataFrame, fingerprints: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """For each of ``queries``, the ``fingerprints`` that are at least ``threshold`` alike; none is missed.

    Both are results of ``fingerprint_documents``. Equal fingerprints are matched once: a row has the
    smallest ``query_id`` and ``doc_id`` of two such groups, their ``n_queries`` and ``n_documents``, and
    the ``likeness``. Empty fingerprints match nothing.

    The index is partitioned by length class. It lists each set under only so many of its rarest
    signatures that a match must share one, which leaves out those that many documents have. Two sets
    are candidates only where a run of shared signatures begins, and only if enough of both is left
    from there on to reach the threshold (Xiao, Wang, Lin and Yu, 2008).
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    sides = queries.withColumn("is_query", F.lit(True)).unionByName(
        fingerprints.withColumn("is_query", F.lit(False))
    )
    sets = sides.filter(F.size("signatures") > 0).groupBy("is_query", "signatures")
    sets = sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    sets = stored(
        sets.withColumn("set", F.monotonically_increasing_id()), "signature-sets"
    )

    postings = sets.select(
        "is_query",
        "set",
        F.size("signatures").alias("size"),
        F.explode("signatures").alias("spot"),
    )
    frequencies = stored(postings.groupBy("spot").count(), "spot-frequencies")
    ranked = salted_join(
        postings, frequencies, "spot", ["set"], weights=frequencies
    ).groupBy("is_query", "set", "size")
    rarest = F.sort_array(F.collect_list(F.struct("count", "spot")))["spot"]
    needed = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9).cast("int") + 1
    entry = "named_struct('spot', spot, 'rest', size - place, 'before', get(spots, place - 1))"
    index = ranked.agg(F.slice(rarest, 1, needed).alias("spots"))
    index = index.selectExpr(
        "is_query", "set", "size", f"inline(transform(spots, (spot, place) -> {entry}))"
    )
    index = stored(index, "spot-index")

    own = length_bucket(F.col("size"), threshold)
    listed = index.filter("NOT is_query").select(
        F.xxhash64("spot", own).alias("list"), "set", "size", "rest", "before"
    )
    asked = index.filter("is_query").withColumn(
        "class", F.explode(F.sequence(own - 1, own + 1))
    )
    asked = asked.select(F.xxhash64("spot", "class"), "set", "size", "rest", "before")
    asked = asked.toDF("list", "query", "query_size", "query_rest", "query_before")
    most_shared = F.least("rest", "query_rest")
    can_reach = (
        most_shared / (F.col("size") + F.col("query_size") - most_shared) >= threshold
    )
    pairs = (
        salted_join(listed, asked, "list", ["set"])
        .filter(can_reach)
        .filter("(before = query_before) IS NOT TRUE")
    )
    pairs = stored(pairs.select("query", "set").distinct(), "spot-candidates")

    of_queries = sets.select("set", "doc_id", "copies", "signatures").toDF(
        "query", "query_id", "n_queries", "asked"
    )
    pairs = salted_join(
        salted_join(pairs, of_queries, "query", ["set"]), sets, "set", ["query"]
    )
    alike = likeness(F.col("asked"), F.col("signatures"), threshold).alias("likeness")
    matches = pairs.select(
        "query_id", "doc_id", "n_queries", F.col("copies").alias("n_documents"), alike
    )
    return matches.filter(F.col("likeness") >= threshold)
