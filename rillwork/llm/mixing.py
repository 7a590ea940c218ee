"""Mix sources to target weights in fixed-length blocks, using only built-in Spark functions.

1. Each source's documents are concatenated in a seeded order and split into blocks of words.
2. A source's target determines how many block slots it fills. Each slot is randomly assigned to an output
   shard, so the per-shard counts are multinomial while every source still meets its target exactly.
3. A source's slots are numbered across the shards and mapped to block numbers by a pseudorandom
   permutation, a new one for each epoch. No block repeats until all have been used.
4. Slots and blocks are joined on the block number.

All randomness is hash-based, so reruns and task retries produce the same mix on any cluster.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.llm.corpus import WHITESPACE_CHARS, WORD_PATTERN, select_texts, variant
from rillwork.llm.layout import with_shuffled_offsets, partition_count, stored

MAX_SOURCES = 100_000
_SHUFFLE_ROUNDS = 32
_DRAWS_PER_ROW = 1 << 16

Weights = Mapping[str | None, float] | Callable[[int], float]


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, most_passes: float
) -> list[Fraction]:
    """Allocate ``share`` times the total size by weight, capping each source at ``most_passes`` times its size.

    A capped source's excess is redistributed to the others by weight, or dropped once all are capped.
    """
    targets, weights = [Fraction(0)] * len(sizes), [
        Fraction(weight) for weight in weights
    ]
    budget = Fraction(share) * sum(sizes)
    remaining_weight = sum(weights)
    for source in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[source] = min(
            Fraction(most_passes) * sizes[source],
            budget * weights[source] / remaining_weight,
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size.
    """

    def swap_or_not(place: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - place, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(place, partner)) < 0, partner
        ).otherwise(place)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``item`` identifies an input row and is the join key between the two DataFrames."""

    items: DataFrame
    """Per input row: ``item``, ``doc_id``, ``variant``, ``source``, ``size``, ``source_size`` and ``target``."""
    spans: DataFrame
    """The mix itself. Each row puts ``length`` words of ``item``, beginning at word ``start``, at ``offset``
    in the block at ``position`` in ``shard``. ``epoch`` is the number of earlier passes over the source."""

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        words_taken = self.spans.groupBy("item").agg(F.sum("length").alias("taken"))
        return self.items.join(words_taken, "item", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def documents(self, docs: DataFrame, place: str | None = None) -> DataFrame:
        """Return one row of ``docs`` per contiguous run of words sampled in an epoch, with that run as ``text``.

        Whitespace is preserved, so each text is a substring of its document. If given, ``place`` names an extra
        struct column with the run's ``epoch``, its first word ``start``, and that word's ``shard`` and ``position``.
        """
        window = Window.partitionBy("item", "epoch").orderBy("start")
        # Gaps and islands: contiguous spans have the same number of skipped words before them.
        n_skipped = F.col("start") + F.col("length") - F.sum("length").over(window)
        runs = (
            self.spans.repartition("item")
            .withColumn("left_out", n_skipped)
            .groupBy("item", "epoch", "left_out")
        )
        run_start = F.min(F.struct("epoch", "start", "shard", "position")).alias(
            "place"
        )
        runs = runs.agg(
            F.struct(run_start, F.sum("length").alias("length")).alias("run")
        )
        runs = runs.join(self.items, "item").groupBy("doc_id", "variant")
        runs = runs.agg(
            F.first("size").alias("size"), F.collect_list("run").alias("runs")
        )
        doc_rows = select_texts(
            docs, F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row")
        )
        doc_rows = doc_rows.select("doc_id", variant(), "row").dropDuplicates(
            ["doc_id", "variant"]
        )
        sampled = doc_rows.join(runs, ["doc_id", "variant"]).select(
            "row", "size", F.inline("runs")
        )

        words = F.regexp_extract_all(
            "row.text",
            F.lit(f"[{WHITESPACE_CHARS}]*+{WORD_PATTERN}[{WHITESPACE_CHARS}]*"),
            0,
        )
        run_text = F.array_join(
            F.slice(words, F.col("place.start") + 1, F.col("length")), ""
        )
        text = F.when(F.col("length") == F.col("size"), F.col("row.text")).otherwise(
            run_text
        )
        sampled = sampled.withColumn("row", F.col("row").withField("text", text))
        return sampled.select(
            "row.*", *([F.col("place").alias(place)] if place else [])
        )


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, share: float, most_passes: float, block: int
) -> DataFrame:
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    source_weights = [
        weights(rank) if callable(weights) else weights.get(name, 0)
        for rank, (name, _) in enumerate(totals)
    ]
    if min([*source_weights, share, most_passes]) < 0:
        raise ValueError("weights, share and most_passes can't be negative")
    plans = []
    targets = compute_capped_targets(
        [size for _, size in totals], source_weights, share, most_passes
    )
    for rank, ((name, size), target) in enumerate(zip(totals, targets)):
        quota = min(round(target), math.floor(most_passes * size))
        n_blocks = -(-size // block)
        full_epochs, remainder = divmod(quota, size or 1)
        plans.append(
            (
                name,
                rank,
                size,
                float(target),
                quota,
                n_blocks,
                full_epochs * n_blocks + -(-remainder // block),
            )
        )
    schema = "source STRING, rank INT, source_size LONG, target DOUBLE, quota LONG, n_blocks LONG, n_slots LONG"
    plans_json = json.dumps([dict(zip(schema.split()[::2], plan)) for plan in plans])
    return doc_sizes.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(plans_json), f"ARRAY<STRUCT<{schema}>>"))
    )


def _assign_slots(
    sources: DataFrame, block: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each slot of the mix a shard, a position in that shard, a source block and a number of words to take."""
    n_shards = max(
        1, round((sources.agg(F.sum("n_slots")).first()[0] or 0) / shard_blocks)
    )
    n_slots = F.col("n_slots")
    first = F.col("first")
    slot = F.col("slot")

    draws = sources.filter(n_slots > 0).select(
        "rank",
        "n_slots",
        F.explode(F.sequence(F.lit(0), n_slots - 1, F.lit(_DRAWS_PER_ROW))).alias(
            "first"
        ),
    )
    draws = draws.repartition(partition_count(sources.sparkSession)).select(
        "rank",
        F.explode(
            F.sequence(first, F.least(first + _DRAWS_PER_ROW, n_slots) - 1)
        ).alias("draw"),
    )
    counts = draws.groupBy(
        "rank", F.pmod(F.xxhash64("rank", "draw", F.lit(seed)), n_shards).alias("shard")
    ).count()
    running_window = (
        Window.partitionBy("rank")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counts = counts.withColumn(
        "first", F.sum("count").over(running_window) - F.col("count")
    )
    # These few rows explode into all slots. An explicit partition count stops AQE from coalescing them into one task.
    counts = counts.repartition(partition_count(sources.sparkSession), "rank", "shard")
    slots = counts.select(
        "rank",
        "shard",
        F.explode(F.sequence(first, first + F.col("count") - 1)).alias("slot"),
    )

    # A source's trailing partial block comes last in every epoch, and its final slot is truncated to the quota.
    epoch = _int_div(slot, F.col("n_blocks"))
    index = slot % F.col("n_blocks")
    n_full = _int_div(F.col("source_size"), block)
    block_idx = F.when(
        index < n_full,
        permute_index(index, n_full, F.xxhash64("rank", epoch, F.lit(seed))),
    ).otherwise(index)
    fill_length = F.least(
        F.lit(block), F.col("quota") - epoch * F.col("source_size") - index * block
    )
    return slots.join(F.broadcast(sources), "rank").select(
        "rank",
        "shard",
        F.xxhash64("rank", "slot", F.lit(~seed)).alias("position"),
        epoch.alias("epoch"),
        block_idx.alias("block"),
        fill_length.alias("filled"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    most_passes: float = 1.0,
    block: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, weighted by the ``source`` column.

    ``weights`` is either a mapping from source to weight (0 if missing) or a function of the source's
    rank in code point order. Every source meets its target to the word, and no word is used more than
    ``ceil(most_passes)`` times. Shards hold about ``shard_blocks`` blocks, to be read in ``position`` order.
    Only one row per source is collected to the driver, for at most ``MAX_SOURCES`` sources.

    A null source is treated as a separate source and ranks last. A text that is null or has no words has
    size 0 and is never sampled. Rows with a null id are dropped, and duplicate rows are mixed independently.
    A very long text spans multiple blocks. Other columns are ignored. Empty input produces no rows.
    """
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = select_texts(docs, F.col("source").cast("string")).select(
        "doc_id", variant(), "source", word_count.alias("size")
    )
    doc_sizes = stored(
        doc_sizes.withColumn("item", F.monotonically_increasing_id()), "sizes"
    )
    sources = stored(
        _plan_sources(doc_sizes, weights, share, most_passes, block).coalesce(1),
        "sources",
    )
    source_lookup = F.broadcast(sources.withColumnRenamed("source", "name"))
    items = doc_sizes.join(source_lookup, F.col("source").eqNullSafe(F.col("name")))

    doc_start = F.col("at")
    doc_end = F.col("at") + F.col("size")
    block_start = F.col("block") * block
    non_empty = items.filter("size > 0").select(
        "rank", "item", "doc_id", "variant", "size"
    )
    pieces = with_shuffled_offsets(
        non_empty, "rank", F.col("size"), ["doc_id", "variant"], "at", seed
    )
    pieces = pieces.withColumn(
        "block",
        F.explode(F.sequence(_int_div(doc_start, block), _int_div(doc_end - 1, block))),
    )
    span_start = F.greatest(doc_start, block_start)
    span_end = F.least(doc_end, block_start + F.col("filled"))
    spans = pieces.join(
        _assign_slots(sources, block, shard_blocks, seed), ["rank", "block"]
    ).filter(span_start < span_end)
    return MixPlan(
        items.select(
            "item", "doc_id", "variant", "source", "size", "source_size", "target"
        ),
        spans.select(
            *("shard", "position", "epoch", "item", "doc_id"),
            (span_start - block_start).alias("offset"),
            (span_start - doc_start).alias("start"),
            (span_end - span_start).alias("length"),
        ),
    )
