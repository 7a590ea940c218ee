"""Two disjoint feature views of a document: one from its text content and one from its page metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rillwork.llm.arrays import changes, parent_indices, encode_words
from rillwork.llm.ngrams import NgramStats, hash_ngrams

# Word shapes whose relative frequency distinguishes prose from low-quality text.
_WORD_SHAPE_PATTERNS = (
    r"[^\pL\pM\pN.,;:!?'\"()-]",
    r"\pN",
    r"^[^\pL\pN]+$",
    r"^\P{Ll}*\p{Lu}\P{Ll}+$",
    r"[.!?]$",
    r"^.{1,3}$",
)
_RATIO_THRESHOLDS = np.array([0.02, 0.1, 0.25, 0.5, 0.75])
_COUNT_THRESHOLDS = np.array([1, 2, 3, 5])
_TAG_SLOTS = 128

# Every feature is in [0, 1] and is quantized to one byte using this many steps.
QUANTIZATION_LEVELS = 255


def _with_threshold_features(ratios: list[np.ndarray]) -> np.ndarray:
    """Return the ratios plus threshold indicators, which let a linear model fit nonlinear effects."""
    return np.column_stack(
        [*ratios, *(ratio[:, None] > _RATIO_THRESHOLDS for ratio in ratios)]
    )


def _quantize(*features: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.rint(np.minimum(block, 1.0) * QUANTIZATION_LEVELS).astype(np.uint8)
            for block in features
        ]
    )


def _word_shape_ratios(
    vocabulary: pa.Array, word_ids: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    row = parent_indices(counts)
    total = np.maximum(counts, 1)
    masks = (
        pc.match_substring_regex(vocabulary, pattern).to_numpy(zero_copy_only=False)
        for pattern in _WORD_SHAPE_PATTERNS
    )
    return [
        np.bincount(row[has_shape[word_ids]], minlength=len(counts)) / total
        for has_shape in masks
    ]


def _repetition_ratios(
    vocabulary: pa.Array, word_ids: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    row = parent_indices(counts)
    total = np.maximum(counts, 1)
    vocab_size = max(len(vocabulary), 1)
    pair_keys = np.sort(row * vocab_size + word_ids)
    group_starts = np.flatnonzero(changes(pair_keys))
    top_word_count = np.zeros(len(counts), np.int64)
    np.maximum.at(
        top_word_count,
        pair_keys[group_starts] // vocab_size,
        np.diff(group_starts, append=len(pair_keys)),
    )
    return [
        np.bincount(row[~changes(word_ids, row)], minlength=len(counts)) / total,
        1
        - np.bincount(pair_keys[group_starts] // vocab_size, minlength=len(counts))
        / total,
        top_word_count / total,
    ]


def content_view(
    texts: pa.Array, ngram_stats: NgramStats, memberships: np.ndarray | None = None
) -> np.ndarray:
    """Compute word shape ratios, repetition ratios and discriminative n-gram features over each full text.

    N-grams are counted by strength, so rare ones accumulate. Counts are also normalized by length, since long
    texts contain some by chance. For texts that ``ngram_stats`` was fitted on, pass their own ``memberships``.
    """
    words = *_, counts = encode_words(texts)
    ngram_hits = ngram_stats.tally(*hash_ngrams(*words), len(texts), memberships)
    ratios = _with_threshold_features(
        [*_word_shape_ratios(*words), *_repetition_ratios(*words)]
    )
    return _quantize(
        ratios,
        ngram_hits / np.sqrt(counts + 1)[:, None],
        *(ngram_hits >= k for k in _COUNT_THRESHOLDS),
    )


def metadata_view(tags: pa.Array) -> np.ndarray:
    """Encode each page's catalogue ``tags`` using feature hashing. The text is never read."""
    encoded = tags.flatten().dictionary_encode()
    hashes = np.fromiter(
        (
            xxhash.xxh32_intdigest(tag.encode())
            for tag in encoded.dictionary.to_pylist()
        ),
        np.int64,
    )
    features = np.zeros((len(tags), _TAG_SLOTS), np.uint8)
    features[
        parent_indices(pc.list_value_length(tags).to_numpy()),
        hashes[encoded.indices.to_numpy()] % _TAG_SLOTS,
    ] = QUANTIZATION_LEVELS
    return features
