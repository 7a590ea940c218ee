"""Cuckoo filters over 64-bit keys (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

A filter is a matrix of 16-bit fingerprints with four slots per bucket; 0 marks an empty slot. It has
no false negatives, has a false positive rate of about 1 in 10,000, and supports deletion.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from rillwork.llm.arrays import lengths_to_offsets

SLOTS_PER_BUCKET = 4
_KEYS_PER_NEW_BUCKET = 3
_MAX_EVICTIONS = 256


def _fingerprint(key):
    return (key >> 32 & 0xFFFFFFFF) % 0xFFFF + 1


def _alternate_bucket(bucket, fingerprint, mask):
    return (bucket ^ fingerprint * 0x5BD1E995) & mask


def build_filter(keys: np.ndarray) -> np.ndarray:
    """Build a filter containing ``keys``, with spare capacity."""
    num_buckets = 1 << (len(keys) // _KEYS_PER_NEW_BUCKET).bit_length()
    while not insert(
        table := np.zeros((num_buckets, SLOTS_PER_BUCKET), np.uint16), keys
    ):
        num_buckets *= 2
    return table


def insert(table: np.ndarray, keys: np.ndarray) -> bool:
    """Add ``keys`` in place. Return False if the filter is full; it has then lost a fingerprint and must be rebuilt."""
    mask = len(table) - 1
    for key in keys.tolist():
        fingerprint = _fingerprint(key)
        bucket = key & mask
        for eviction in range(_MAX_EVICTIONS):
            if table[bucket].all():
                bucket = _alternate_bucket(bucket, fingerprint, mask)
            slot = table[bucket].argmin()
            if not table[bucket, slot]:
                table[bucket, slot] = fingerprint
                break
            slot = (fingerprint + eviction) % SLOTS_PER_BUCKET
            fingerprint, table[bucket, slot] = int(table[bucket, slot]), fingerprint
            bucket = _alternate_bucket(bucket, fingerprint, mask)
        else:
            return False
    return True


def delete(table: np.ndarray, keys: np.ndarray) -> None:
    """Remove ``keys`` in place. Each must have been inserted, or another key's fingerprint could be removed."""
    mask = len(table) - 1
    for key in keys.tolist():
        fingerprint = _fingerprint(key)
        bucket = key & mask
        if fingerprint not in table[bucket]:
            bucket = _alternate_bucket(bucket, fingerprint, mask)
        table[bucket, table[bucket].tolist().index(fingerprint)] = 0


def from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint16).reshape(-1, SLOTS_PER_BUCKET).copy()


def concat_filters(
    num_shards: int, filters: Mapping[int, np.ndarray | None]
) -> tuple[np.ndarray, ...]:
    """Concatenate the filters of all shards into plain arrays that any worker can unpickle.

    A shard with no entry is empty. A shard whose entry is None is not loaded, so it may contain any key.
    """
    empty_filter = np.zeros((1, SLOTS_PER_BUCKET), np.uint16)
    tables = [
        empty_filter if filters.get(shard) is None else filters[shard]
        for shard in range(num_shards)
    ]
    not_loaded = np.array(
        [filters.get(shard, empty_filter) is None for shard in range(num_shards)]
    )
    return (
        np.concatenate(tables),
        lengths_to_offsets([len(table) for table in tables]),
        not_loaded,
    )


def might_contain(
    filters: tuple[np.ndarray, ...], shard_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return whether each key may be in its shard's filter. ``filters`` is the result of ``concat_filters``."""
    table, offsets, not_loaded = filters
    fingerprints = _fingerprint(keys)
    mask = offsets[shard_ids + 1] - offsets[shard_ids] - 1
    buckets = offsets[shard_ids] + np.stack(
        [keys & mask, _alternate_bucket(keys & mask, fingerprints, mask)]
    )
    return not_loaded[shard_ids] | (table[buckets] == fingerprints[:, None]).any(
        axis=(0, 2)
    )
