"""Pack pieces into as few sequences as possible with the minimum bin slack heuristic (Gupta and Ho, 1999).

Pieces of the same length are interchangeable, so the search only needs a histogram of lengths: at most
``capacity`` counts, regardless of corpus size. Each bin starts with the longest remaining piece, and a
subset-sum table stored as an integer bitset finds the best way to fill the rest. That pattern is
repeated as many times as the counts allow. Spark then ranks the pieces of each length, and a piece's
rank determines its bin and its offset in that bin.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.llm.layout import with_shuffled_offsets, stored

_PLACEMENT_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("of_length", "first_rank", "n", "per_bin", "first_bin", "at")
    ]
)


def find_best_fill(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece counts per length that fill ``capacity`` most fully. Ties favor longer pieces."""
    reachable = 1
    steps = []
    capacity_mask = (2 << capacity) - 1
    for length in sorted(
        (length for length in available if length <= capacity), reverse=True
    ):
        # Binary splitting: groups of 1, 2, 4... pieces can sum to any count.
        remaining = min(available[length], capacity // length)
        group_size = 1
        while remaining and not reachable >> capacity:
            group_size = min(group_size, remaining)
            steps.append((reachable, length, group_size))
            reachable |= reachable << length * group_size & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def bin_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, n_bins)`` pairs that together pack all pieces, given their ``counts`` per length."""
    remaining = +Counter(counts)
    while remaining:
        longest = Counter([max(remaining)])
        pattern = longest + find_best_fill(
            remaining - longest, capacity - max(remaining)
        )
        n_bins = min(remaining[length] // n for length, n in pattern.items())
        yield pattern, n_bins
        remaining -= {length: n * n_bins for length, n in pattern.items()}


def _plan_placements(counts: Mapping[int, int], capacity: int) -> tuple[pa.Table, int]:
    """Return a table mapping each length's rank ranges to bins, and the total number of bins."""
    placements, next_rank, n_bins = [], Counter(), 0
    for pattern, repeats in bin_patterns(counts, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            placements.append(
                dict(
                    zip(
                        _PLACEMENT_SCHEMA.names,
                        (
                            length,
                            next_rank[length],
                            per_bin * repeats,
                            per_bin,
                            n_bins,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length] += per_bin * repeats
            offset += per_bin * length
        n_bins += repeats
    return pa.Table.from_pylist(placements, _PLACEMENT_SCHEMA), n_bins


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``doc_id``, ``piece`` and ``length`` a ``sequence_id`` and an ``offset`` in that sequence.

    Offsets are contiguous from 0, and no sequence exceeds ``capacity``. A full-length piece forms its own
    sequence and is never shuffled. Sequence ids are not consecutive.

    Other columns are passed through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate rows are packed as separate pieces, and null ids are treated like any other. A length that is
    null or outside ``1 .. capacity`` raises ``ValueError``. Empty input produces no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row = F.struct(*[pieces[f"`{name}`"] for name in pieces.columns]).alias("row")
    rows = pieces.select(
        "doc_id",
        "piece",
        "length",
        F.monotonically_increasing_id().alias("serial"),
        row,
    )
    rows = stored(rows, "pieces")
    length = F.col("length")
    counts = dict(
        rows.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    placements, n_bins = _plan_placements(
        {length: n for length, n in counts.items() if length < capacity}, capacity
    )

    ranked = with_shuffled_offsets(
        rows.filter(length < capacity),
        "length",
        F.lit(1),
        ["doc_id", "piece", "serial"],
        "rank",
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    join_condition = (
        (length == F.col("of_length"))
        & (relative_rank >= 0)
        & (relative_rank < F.col("n"))
    )
    packed = ranked.join(
        F.broadcast(pieces.sparkSession.createDataFrame(placements)), join_condition
    ).select(
        "row.*",
        (
            F.col("first_bin") + F.call_function("div", relative_rank, F.col("per_bin"))
        ).alias("sequence_id"),
        (F.col("at") + relative_rank % F.col("per_bin") * length).alias("offset"),
    )
    return packed.unionAll(
        rows.filter(length == capacity).select(
            "row.*", F.col("serial") + n_bins, F.lit(0)
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(F.col("pieces.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
