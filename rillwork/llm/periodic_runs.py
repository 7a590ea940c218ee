"""Detect and collapse periodic runs: spans in which the same words repeat consecutively, with any period.

Every run has a Lyndon root, a rotation of its period that extends exactly to the next smaller suffix
under either the word ordering or its reverse (Bannai et al., 2017), so each word yields two
candidates. A candidate is extended to the right using the document's suffix tree, and to the left using
the suffix tree of the reversed document, each in constant time. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.llm.arrays import (
    iter_chunks,
    list_array,
    lengths_to_offsets,
    parent_indices,
    split_by_size,
    encode_words,
)
from rillwork.llm.corpus import select_texts
from rillwork.llm.suffix_tree import SuffixForest

_RESULT_SCHEMA = "doc_id BIGINT, n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"
_WORDS_PER_FOREST = 1 << 15


def _next_smaller(ranks: np.ndarray, is_end: np.ndarray) -> np.ndarray:
    """For each position, return the next position with a smaller rank, or the end of its text if there is none."""
    ranks = np.where(is_end, ranks.min() - 1, ranks)
    ascents = np.flatnonzero((ranks[:-1] < ranks[1:]) & ~is_end[:-1])
    rank_list = ranks.tolist()
    next_pos = list(range(1, len(ranks) + 1))
    for pos in ascents[::-1].tolist():
        rank = rank_list[pos]
        candidate = next_pos[pos + 1]
        while rank_list[candidate] > rank:
            candidate = next_pos[candidate]
        next_pos[pos] = candidate
    return np.array(next_pos, np.int64)


def _compute_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return one (start, length, period) column per run found in concatenated, zero-terminated texts."""
    is_end = symbols == 0
    forward_forest = SuffixForest(symbols)
    word_positions = np.flatnonzero(~is_end)
    root = np.tile(word_positions, 2)
    period = (
        np.concatenate(
            [
                _next_smaller(sign * forward_forest.ranks, is_end)[word_positions]
                for sign in (1, -1)
            ]
        )
        - root
    )
    right = forward_forest.common_extension(root, root + period)

    # Each run is reported by its first root, which extends less than one period to the left. Check that the
    # leftmost word a candidate requires matches, so that most documents skip building the reverse suffix tree.
    min_left = np.maximum(np.maximum(period, min_length - period) - right, 0)
    candidates = np.flatnonzero((min_left < period) & (min_left <= root))
    leftmost_pos = (root - min_left)[candidates]
    candidates = candidates[
        symbols[leftmost_pos] == symbols[leftmost_pos + period[candidates]]
    ]
    if not len(candidates):
        return np.zeros((3, 0), np.int64)
    root = root[candidates]
    period = period[candidates]
    right = right[candidates]

    doc_index = np.cumsum(is_end) - is_end
    positions = np.flatnonzero(np.isin(doc_index, doc_index[root]))
    reverse_forest = SuffixForest(np.roll(symbols[positions][::-1], -1))
    reverse_pos = len(positions) - 1 - np.searchsorted(positions, root)
    left = reverse_forest.common_extension(reverse_pos, reverse_pos - period)
    return np.stack([root - left, left + period + right, period])[
        :, (min_left[candidates] <= left) & (left < period)
    ]


def _find_runs_in_batches(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        vocabulary, word_ids, n_words = encode_words(chunk["text"])
        symbols = np.insert(
            word_ids.astype(np.int64) + 1, lengths_to_offsets(n_words)[1:], 0
        )
        offsets, doc_index = lengths_to_offsets(n_words + 1), parent_indices(
            n_words + 1
        )
        raw_runs = [
            _compute_runs(
                symbols[offsets[group.start] : offsets[group.stop]], min_length
            )
            + [[offsets[group.start]], [0], [0]]
            for group in split_by_size(n_words + 1, _WORDS_PER_FOREST)
        ]
        raw_runs = np.concatenate(raw_runs, axis=1)
        start, length, period = raw_runs[:, np.lexsort([raw_runs[2], raw_runs[0]])]
        runs = pa.StructArray.from_arrays(
            [start - offsets[doc_index[start]], length, period],
            ["start", "length", "period"],
        )

        repeat_starts, repeat_ends = (
            np.bincount(start + delta, minlength=len(symbols))
            for delta in (period, length)
        )
        keep_mask = (np.cumsum(repeat_starts - repeat_ends) == 0) & (symbols > 0)
        kept_words = list_array(
            vocabulary.take(symbols[keep_mask] - 1),
            lengths_to_offsets(keep_mask)[offsets],
        )
        yield pa.record_batch(
            [
                chunk["doc_id"],
                n_words,
                list_array(runs, np.searchsorted(start, offsets)),
                pc.binary_join(kept_words, " "),
            ],
            ["doc_id", "n_words", "runs", "collapsed"],
        )


def find_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` (sorted by start, then period) and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a span of at
    least ``min_length`` words that contains its smallest period at least twice and cannot be extended
    in either direction. Runs may overlap and nest. ``collapsed`` drops every word that falls after the
    first period of any run and joins the remaining words with single spaces.

    A null or blank text has no runs and collapses to an empty string. Very long texts are not split,
    and need about 500 bytes of memory per word. Rows with a null id are dropped, duplicate rows each
    produce an output row, and other columns are ignored. Empty input returns no rows.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")
    return select_texts(docs).mapInArrow(
        partial(_find_runs_in_batches, min_length), _RESULT_SCHEMA
    )


def longest_run(runs: Column) -> Column:
    """Return a document's longest run, or null if it has none. Ties go to the first run in the array."""
    return F.aggregate(
        runs,
        F.get(runs, 0),
        lambda longest, run: F.when(run["length"] > longest["length"], run).otherwise(
            longest
        ),
    )


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Return each document's run count, its longest run with the exponent in thousandths, and output checksums."""
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return runs_df.withColumn("longest", longest_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
