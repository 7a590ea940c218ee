"""MinHash sketches of word shingles, and a sequential Bayesian test for comparing them.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012): signatures are compared one batch of
hashes at a time, and a pair is pruned as soon as it is sufficiently unlikely to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rillwork.llm.arrays import (
    CHUNK_BYTES,
    changes,
    iter_chunks,
    list_array,
    mixed,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    matrix_to_binary,
    split_by_size,
    encode_words,
)

SKETCH_SCHEMA = (
    "n_shingles BIGINT, set_digest BINARY, signature BINARY, buckets ARRAY<BIGINT>"
)

NUM_HASHES = 256
_BATCH_SIZE = 32
_PERMUTATION_CHUNK_SIZE = 1 << 16
_MAX_BAND_SIZE = 16


def _build_shingles(
    words: np.ndarray,
    n_words: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles and their count.

    A non-empty text with fewer than ``width`` words yields one shingle. ``words`` must be non-zero
    integers. ``combine`` merges a partial shingle and its next word into a single integer.
    """
    words = np.append(words, np.zeros(width, words.dtype))
    counts = np.where(n_words > width, n_words - width + 1, n_words > 0)
    starts = concat_ranges(lengths_to_offsets(n_words)[:-1], counts)
    text_idx = parent_indices(counts)
    shingles = words[starts]
    for position in range(1, width):
        shingles = combine(
            shingles, words[starts + position] * (n_words > position)[text_idx]
        )
    offsets = lengths_to_offsets(counts).tolist()
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    is_distinct = changes(shingles, text_idx)
    return shingles[is_distinct], np.bincount(
        text_idx[is_distinct], minlength=len(n_words)
    )


def _encode_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode shingles as small, collision-free integers. The codes are only valid within ``texts``."""
    vocabulary, word_ids, n_words = encode_words(pc.ascii_lower(texts))

    def combine(shingles: np.ndarray, words: np.ndarray) -> np.ndarray:
        return (
            pa.array(shingles * (len(vocabulary) + 1) + words)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(int)
        )

    return _build_shingles(word_ids.astype(int) + 1, n_words, width, combine)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash shingles to 64-bit values that are consistent across tasks."""
    vocabulary, word_ids, n_words = encode_words(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    return _build_shingles(
        hashes[word_ids],
        n_words,
        width,
        lambda shingles, words: mixed(shingles) + words,
    )


def _intersection_and_union_sizes(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the shingle sets for each pair of texts."""
    shingles, sizes = _encode_shingles(texts, width)
    offsets = lengths_to_offsets(sizes)
    in_left = np.zeros(shingles.max(initial=0) + 1, bool)
    intersection = np.zeros(len(left), np.int64)
    order = np.argsort(left)
    for pairs in np.split(order, np.flatnonzero(changes(left[order]))[1:]):
        left_shingles = shingles[offsets[left[pairs[0]]] : offsets[left[pairs[0]] + 1]]
        right_idx = right[pairs]
        in_left[left_shingles] = True
        cum_matches = lengths_to_offsets(
            in_left[shingles[concat_ranges(offsets[right_idx], sizes[right_idx])]]
        )
        intersection[pairs], in_left[left_shingles] = (
            np.diff(cum_matches[lengths_to_offsets(sizes[right_idx])]),
            False,
        )
    return intersection, sizes[left] + sizes[right] - intersection


def _minhash_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one row of ``NUM_HASHES`` MinHash values per set, or zeros for an empty set."""
    multipliers = mixed(np.arange(1, NUM_HASHES + 1)).astype(np.uint32) | np.uint32(1)
    minhashes = np.zeros((len(sizes), NUM_HASHES), np.uint32)
    non_empty = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(sizes[non_empty])
    for chunk in split_by_size(sizes[non_empty], _PERMUTATION_CHUNK_SIZE):
        values = shingles[offsets[chunk.start] : offsets[chunk.stop]].astype(np.uint32)
        starts = offsets[chunk] - offsets[chunk.start]
        minhashes[non_empty[chunk]] = np.stack(
            [np.minimum.reduceat(values * m, starts) for m in multipliers], axis=1
        )
    return minhashes


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treats two texts as similar if the Jaccard similarity of their ``width``-word shingles is at least ``percent``.

    ``miss_probability`` bounds the probability that a pair exactly at the threshold shares no LSH band.
    It is also the pruning cutoff: a pair is dropped once its posterior probability of being similar is lower.
    """

    width: int = 5
    percent: int = 80
    miss_probability: float = 5e-6

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "width must be positive, percent in (0, 100] and miss_probability in (0, 1)"
            )
        if not self.band_length:
            raise ValueError(
                f"{NUM_HASHES} hashes can't keep misses below {self.miss_probability} at {self.percent}%"
            )

    @cached_property
    def band_length(self) -> int:
        """The largest band size that satisfies ``miss_probability``. Larger bands give fewer false positives."""
        miss_probs = {
            n: (1 - (self.percent / 100) ** n) ** (NUM_HASHES // n)
            for n in range(1, _MAX_BAND_SIZE + 1)
        }
        return max(
            (n for n, prob in miss_probs.items() if prob <= self.miss_probability),
            default=0,
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matches after each batch that keeps the posterior above ``miss_probability``.

        The prior is uniform. Signatures store one byte per MinHash value, so one in 256 matches by chance.
        """
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) / 256
        meets_threshold = similarity >= min(self.percent / 100, similarity[-1])
        min_matches = []
        for n_compared in range(_BATCH_SIZE, NUM_HASHES + 1, _BATCH_SIZE):
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                n_compared - matches
            ) * np.log1p(-match_prob)
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            posterior = likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(
                axis=1
            )
            min_matches.append(
                min(
                    n_compared, int(np.count_nonzero(posterior < self.miss_probability))
                )
            )
        return min_matches

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with the ``SKETCH_SCHEMA`` columns.

        An empty shingle set gets no buckets and a digest unique to its ``doc_id``, so it matches nothing.
        """
        n_bands = NUM_HASHES // self.band_length
        for chunk in iter_chunks(batches):
            shingles, sizes = _hash_shingles(chunk["text"], self.width)
            minhashes, offsets = (
                _minhash_signatures(shingles, sizes),
                lengths_to_offsets(sizes).tolist(),
            )
            buckets = np.arange(n_bands, dtype=np.uint64)
            for band_row in range(self.band_length):
                buckets = (
                    mixed(buckets)
                    + minhashes[:, band_row * n_bands : (band_row + 1) * n_bands]
                )
            digests = [
                (
                    xxhash.xxh3_128_digest(shingles[start:stop])
                    if stop > start
                    else b"%d" % doc_id
                )
                for doc_id, start, stop in zip(
                    chunk["doc_id"].to_pylist(), offsets, offsets[1:]
                )
            ]
            bucket_lists = list_array(
                buckets[sizes > 0].view(np.int64).ravel(),
                lengths_to_offsets(n_bands * (sizes > 0)),
            )
            passthrough = chunk.drop_columns("text")
            yield pa.record_batch(
                [
                    *passthrough.columns,
                    sizes,
                    digests,
                    matrix_to_binary(mixed(minhashes).astype(np.uint8)),
                    bucket_lists,
                ],
                [
                    *passthrough.column_names,
                    "n_shingles",
                    "set_digest",
                    "signature",
                    "buckets",
                ],
            )

    def shingle_sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with a ``shingles`` column holding the hashes of its distinct shingles."""
        for chunk in iter_chunks(batches):
            shingles, sizes = _hash_shingles(chunk["text"], self.width)
            shingle_lists = list_array(
                shingles.view(np.int64), lengths_to_offsets(sizes)
            )
            yield chunk.drop_columns("text").append_column("shingles", shingle_lists)

    def plausible(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of the pairs ``(left[i], right[i])`` that pass the size filter and Bayesian pruning."""
        smaller = np.minimum(sizes[left], sizes[right])
        larger = np.maximum(sizes[left], sizes[right])
        candidates = np.flatnonzero(100 * smaller >= self.percent * larger)
        matches = np.zeros(len(candidates), np.int64)
        for batch_idx, min_matches in enumerate(self.least_matches):
            batch = signatures[
                :, batch_idx * _BATCH_SIZE : (batch_idx + 1) * _BATCH_SIZE
            ]
            matches += np.bitwise_count(
                (batch[left[candidates]] == batch[right[candidates]]).view(np.uint64)
            ).sum(1, np.int64)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def confirmed(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair ``(texts[left[i]], texts[right[i]])`` is similar by exact Jaccard similarity.

        Full shingle sets are compared without hashing. The texts are split into chunks, and at most two
        chunks are shingled at a time.
        """
        sizes = pc.binary_length(texts).to_numpy()
        chunk_ids = lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES
        order = np.lexsort([chunk_ids[right], chunk_ids[left]])
        is_similar = np.zeros(len(left), bool)
        for pairs in np.split(
            order,
            np.flatnonzero(changes(chunk_ids[left[order]], chunk_ids[right[order]])),
        )[1:]:
            text_idx, inverse = np.unique(
                [left[pairs], right[pairs]], return_inverse=True
            )
            intersection, union = _intersection_and_union_sizes(
                texts.take(text_idx), *inverse.reshape(2, -1), self.width
            )
            is_similar[pairs] = (intersection > 0) & (
                100 * intersection >= self.percent * union
            )
        return is_similar
