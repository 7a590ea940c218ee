"""Select hashed unigrams and bigrams that are predictive of a class, and count them in full texts.

The n-grams of the training examples are counted on the executors. Every hash slot that is clearly associated
with a class is collected to the driver, with no top-k cutoff. ``NGRAM_ORDERS * NUM_SLOTS`` bounds the model size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rillwork.llm.arrays import (
    to_byte_buffer,
    changes,
    iter_chunks,
    mixed,
    parent_indices,
    concat_ranges,
    encode_words,
)

NGRAM_ORDERS = 2
NUM_SLOTS = 1 << 21
STRENGTH_THRESHOLDS = np.array([0.2, 0.3, 0.4, 0.55, 0.75])

_PUNCTUATION = ".,;:!?\"'()[]«»“”"


def hash_ngrams(
    vocabulary: pa.Array, word_ids: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash slot of every unigram and bigram.

    Words are lowercased and stripped of leading and trailing punctuation before hashing.
    """
    data, offsets = to_byte_buffer(
        pc.utf8_lower(pc.utf8_trim(vocabulary, _PUNCTUATION))
    )
    positional_bytes = data + concat_ranges(
        np.full(len(vocabulary), 256), np.diff(offsets), step=256
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mixed(positional_bytes))]
    )
    unigrams = mixed(np.diff(prefix_sums[offsets]))[word_ids]
    text_idx = parent_indices(n_words)
    bigram_ends = np.flatnonzero(~changes(text_idx))
    bigrams = mixed(3 * unigrams[bigram_ends - 1] + unigrams[bigram_ends])
    return np.append(text_idx, text_idx[bigram_ends]), np.append(
        unigrams % NUM_SLOTS, NUM_SLOTS + bigrams % NUM_SLOTS
    ).astype(np.int32)


def one_hot_classes(classes: pa.Array) -> np.ndarray:
    """One-hot encode each row's list of label values (0, 1 or -1 for unknown) into two columns per label."""
    return (
        (classes.flatten().to_numpy()[:, None] == np.arange(2))
        .reshape(len(classes), -1)
        .astype(np.int32)
    )


def _distinct_pairs(
    text_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(values.astype(np.int64) << 32 | text_idx)
    packed = packed[changes(packed)]
    return packed & 0xFFFFFFFF, packed >> 32


def _opposite_class_counts(counts: np.ndarray) -> np.ndarray:
    return counts[..., np.arange(counts.shape[-1]) ^ 1]


def ngram_strengths(
    class_counts: np.ndarray, opposite_counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Score how far an n-gram raises a class's probability above its prior, from 0 (no lift) to 1 (certainty).

    The class's share of the examples containing the n-gram is estimated by the Wilson score lower bound at
    two standard errors (Wilson, 1927), so rare n-grams score low.
    """
    doc_freq = class_counts + opposite_counts
    prior = (totals + 1) / (totals + _opposite_class_counts(totals) + 2)
    lower_bound = (
        class_counts
        + 2
        - 2 * np.sqrt(class_counts / np.maximum(doc_freq, 1) * opposite_counts + 1)
    ) / (doc_freq + 4)
    return (lower_bound - prior) / (1 - prior)


@dataclass(frozen=True)
class NgramStats:
    """Per-class document frequencies (``counts``) of the informative ``slots``, and the class sizes (``totals``)."""

    slots: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def tally(
        self,
        text_idx: np.ndarray,
        slots: np.ndarray,
        n_texts: int,
        own_classes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Count each text's distinct n-grams that reach each strength threshold, by n-gram order and class.

        For training examples, pass their one-hot ``own_classes`` to use leave-one-out counts, so that they
        are scored like unseen texts.
        """
        slot_idx = (
            pc.index_in(pa.array(slots), pa.array(self.slots)).fill_null(-1).to_numpy()
        )
        text_idx, slot_idx = _distinct_pairs(
            text_idx[slot_idx >= 0], slot_idx[slot_idx >= 0]
        )
        class_counts = self.counts[slot_idx] - (
            0 if own_classes is None else own_classes[text_idx]
        )
        tiers = np.digitize(
            ngram_strengths(
                class_counts, _opposite_class_counts(class_counts), self.totals
            ),
            STRENGTH_THRESHOLDS,
        )
        shape = (n_texts, NGRAM_ORDERS, len(self.totals), len(STRENGTH_THRESHOLDS) + 1)
        hits, class_idx = np.nonzero(tiers)
        flat_idx = np.ravel_multi_index(
            (
                text_idx[hits],
                self.slots[slot_idx[hits]] // NUM_SLOTS,
                class_idx,
                tiers[hits, class_idx],
            ),
            shape,
        )
        tier_counts = np.bincount(flat_idx, minlength=np.prod(shape)).reshape(shape)
        return tier_counts[..., :0:-1].cumsum(axis=-1).reshape(n_texts, -1)


def _count(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        text_idx, slots = _distinct_pairs(*hash_ngrams(*encode_words(chunk["text"])))
        starts = np.flatnonzero(changes(slots))
        counts = np.add.reduceat(
            one_hot_classes(chunk["classes"])[text_idx], starts, dtype=np.int32
        )
        yield pa.record_batch(
            [slots[starts].astype(np.int32), *counts.T], ["slot", *names]
        )


def _filter_informative_slots(
    totals: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep slots that reach the lowest strength threshold, allowing for one opposite-class example to be left out."""
    for batch in batches:
        class_counts = np.column_stack(batch.columns[1:])
        max_strengths = ngram_strengths(
            class_counts,
            np.maximum(_opposite_class_counts(class_counts) - 1, 0),
            totals,
        )
        yield batch.filter((max_strengths >= STRENGTH_THRESHOLDS[0]).any(axis=1))


def fit_ngram_stats(examples: DataFrame, n_labels: int) -> NgramStats:
    """Compute per-class n-gram counts from rows of ``text`` and ``classes``. Empty input yields no slots."""
    names = [f"class_{i}" for i in range(2 * n_labels)]
    count_exprs = [f"count_if(classes[{i // 2}] = {i % 2})" for i in range(len(names))]
    totals = np.array(examples.selectExpr(*count_exprs).first())
    slot_counts = examples.mapInArrow(
        partial(_count, names), ", ".join(f"{name} INT" for name in ["slot", *names])
    )
    slot_counts = slot_counts.groupBy("slot").sum(*names).toDF("slot", *names)
    slots, *counts = (
        slot_counts.mapInArrow(
            partial(_filter_informative_slots, totals), slot_counts.schema
        )
        .toArrow()
        .sort_by("slot")
        .columns
    )
    return NgramStats(
        slots.to_numpy(), np.column_stack(counts).astype(np.int32), totals
    )
