"""Exact substring deduplication: remove passages that occur in an earlier document, using suffix sorting.

Building a collection's Burrows-Wheeler transform (BWT) column by column takes one round per symbol
of its longest string. Documents are therefore split into short overlapping segments, such that
identical windows always land in the same shard, and each shard builds the BWT of its own segments:

1. A window's anchor (minimizer) is the minimum hash of its half-length substrings, so identical
   windows have the same anchor. Consecutive windows with the same anchor form a segment. Only the
   anchors are shuffled at first, to find the candidate segments that could match another document.
2. The candidates' bytes are shuffled to their anchor's shard. Suffixes that share a full window are
   adjacent in sorted order, and all but those of the earliest document are marked as duplicates.
3. The marked ranges are merged into spans per document and removed.

A hot anchor, one shared by very many documents, would skew its shard. Its segments are split into
single windows, each routed by its own hash. No step can produce false negatives or false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.llm.arrays import (
    binary_array,
    to_byte_buffer,
    changes,
    iter_chunks,
    list_array,
    lengths_to_offsets,
    parent_indices,
    bundle_by_shard,
    concat_ranges,
    split_by_size,
    unpacked,
)
from rillwork.llm.bwt import sort_suffixes
from rillwork.llm.corpus import select_texts, variant
from rillwork.llm.layout import partition_count, stored

_TEXT_BYTES_PER_SHARD = 6 << 20
_HASHED_AT_ONCE = 1 << 15
_SYMBOLS_PER_TRANSFORM = 1 << 17

# An anchor is hot if it occurs in this many documents of one chunk, or has this many segments in total.
_CROWDED_IN_CHUNK = 64
_CROWDED_IN_ALL = 100_000

_ANCHORS = "shard INT, anchor ARRAY<BIGINT>, doc_id ARRAY<BIGINT>, start ARRAY<INT>, windows ARRAY<SMALLINT>"
_SEGMENTS = (
    "shard INT, route ARRAY<INT>, doc_id ARRAY<BIGINT>, variant ARRAY<INT>, start ARRAY<INT>, "
    "windows ARRAY<SMALLINT>, segment ARRAY<BINARY>"
)
_MARKS = "shard INT, doc_id ARRAY<BIGINT>, kind ARRAY<INT>, start ARRAY<INT>, stop ARRAY<INT>"
_SPANS = "doc_id BIGINT, kinds ARRAY<INT>, starts ARRAY<INT>, stops ARRAY<INT>"
_RESULT = "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: INT, stop: INT>>, kept BINARY"


class _Segments(NamedTuple):
    """Runs of consecutive windows in a chunk, as arrays of row index, chunk byte offset, window count and anchor."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def only(self, selector: np.ndarray) -> _Segments:
        return _Segments(*(column[selector] for column in self))

    def split(self, max_windows: int) -> _Segments:
        """Split the segments so that each has at most ``max_windows`` windows."""
        n_parts = -(-self.windows // max_windows)
        parent = parent_indices(n_parts)
        first = concat_ranges(self.first, n_parts, max_windows)
        windows = np.minimum((self.first + self.windows)[parent] - first, max_windows)
        return _Segments(self.row[parent], first, windows, self.anchor[parent])


def _compute_window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of the window starting at each byte offset."""
    gram_size = max(1, window // 2)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    anchors = np.empty(max(0, len(data) - window + 1), np.int64)
    for block_start in range(0, len(anchors), _HASHED_AT_ONCE):
        block = uint64_view[
            block_start : block_start + _HASHED_AT_ONCE + window - 1
        ].copy()
        hashes = np.zeros(len(block) - gram_size + 1, np.uint64)
        for offset in range(0, gram_size, 8):
            hashes ^= block[offset : offset + len(hashes)] << np.uint64(
                8 * max(0, offset + 8 - gram_size)
            )
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        covered = 1
        while step := min(covered, window - gram_size + 1 - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        anchors[block_start : block_start + len(hashes)] = hashes.view(np.int64)
    return anchors


def _build_segments(data: np.ndarray, offsets: np.ndarray, window: int) -> _Segments:
    anchors = _compute_window_anchors(data, window)
    is_start = changes(anchors)
    start_limits = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    boundaries = np.concatenate([offsets, start_limits])
    is_start[boundaries[boundaries < len(is_start)]] = True
    starts = np.flatnonzero(is_start)
    row = np.searchsorted(offsets, starts, "right") - 1
    segments = _Segments(
        row, starts, np.diff(starts, append=len(anchors)), anchors[starts]
    )
    return segments.only(starts < start_limits[row]).split(window // 2 + 2)


def _emit_anchors(
    window: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's anchor and position. A negative window count flags an anchor known to be hot.

    One segment per hot anchor goes to the anchor's shard to report it. The rest are salted across all shards.
    """
    for chunk in iter_chunks(batches):
        data, offsets = to_byte_buffer(chunk["text"])
        segments = _build_segments(data, offsets, window)
        codes = (
            pa.array(segments.anchor)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        pair_keys = np.sort(codes * len(chunk) + segments.row)
        is_hot = (
            np.bincount(pair_keys[changes(pair_keys)] // len(chunk))
            >= _CROWDED_IN_CHUNK
        )[codes]
        is_first = changes(np.maximum.accumulate(codes))
        yield bundle_by_shard(
            np.where(
                is_hot & ~is_first, segments.anchor ^ segments.first, segments.anchor
            ),
            shards,
            anchor=segments.anchor,
            doc_id=chunk["doc_id"].to_numpy()[segments.row],
            start=(segments.first - offsets[segments.row]).astype(np.int32),
            windows=np.where(is_hot, -segments.windows, segments.windows).astype(
                np.int16
            ),
        )


def _marks(
    shards: int,
    doc_id: np.ndarray,
    kind: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
) -> pa.Table:
    columns = {
        "kind": kind.astype(np.int32),
        "start": start.astype(np.int32),
        "stop": stop.astype(np.int32),
    }
    return pa.table(bundle_by_shard(doc_id, shards, doc_id=doc_id, **columns))


def _mark_shared_windows(shards: int, received: pa.Table) -> pa.Table:
    """Mark windows whose anchor is hot (kind 1), or otherwise occurs in more than one document (kind 0)."""
    order = np.argsort(anchor := unpacked(received, "anchor"))
    doc_id, start, windows = (
        unpacked(received, name)[order] for name in ("doc_id", "start", "windows")
    )
    bounds = np.flatnonzero(changes(anchor[order]))
    sizes = np.diff(bounds, append=len(order))
    is_hot = (np.minimum.reduceat(windows, bounds) < 0) | (sizes >= _CROWDED_IN_ALL)
    shared = np.repeat(
        is_hot
        | (np.minimum.reduceat(doc_id, bounds) < np.maximum.reduceat(doc_id, bounds)),
        sizes,
    )
    start = start[shared]
    return _marks(
        shards,
        doc_id[shared],
        np.repeat(is_hot, sizes)[shared],
        start,
        start + np.abs(windows[shared]),
    )


def _merge_marks(received: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent marks of the same kind into maximal spans, with one row per document."""
    doc_id, kind, start, stop = (
        unpacked(received, name) for name in ("doc_id", "kind", "start", "stop")
    )
    order = np.lexsort([start, kind, doc_id])
    doc_id = doc_id[order]
    kind = kind[order]
    start = start[order]
    stop = stop[order]
    group_offset = np.cumsum(changes(doc_id, kind)) << 32
    max_stop = np.maximum.accumulate(group_offset + stop)
    span_idx = np.flatnonzero(
        np.append(True, (group_offset + start)[1:] > max_stop[:-1])
    )
    doc_offsets = np.flatnonzero(changes(doc_id[span_idx]))
    spans = {
        "kinds": kind[span_idx],
        "starts": start[span_idx],
        "stops": np.maximum.reduceat(stop, span_idx),
    }
    columns = {
        name: list_array(values, np.append(doc_offsets, len(span_idx)))
        for name, values in spans.items()
    }
    return pa.table({"doc_id": doc_id[span_idx[doc_offsets]], **columns})


def _span_mask(
    chunk: pa.RecordBatch, offsets: np.ndarray, kind: np.ndarray | int
) -> np.ndarray:
    """Return a mask of the chunk's bytes that fall within one of their row's spans of the given kind."""
    row = parent_indices(pc.list_value_length(chunk["kinds"]).fill_null(0).to_numpy())
    is_kind = (
        chunk["kinds"].flatten().to_numpy() == np.broadcast_to(kind, len(chunk))[row]
    )
    deltas = np.zeros(offsets[-1] + 1, np.int8)
    for name, sign in (("starts", 1), ("stops", -1)):
        np.add.at(
            deltas,
            np.minimum(
                offsets[row] + chunk[name].flatten().to_numpy(), offsets[row + 1]
            )[is_kind],
            sign,
        )
    return np.cumsum(deltas[:-1], dtype=np.int8) > 0


def _min_doc_ids(numbers: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    min_ids = np.full(numbers.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, numbers, doc_id)
    return min_ids


def _emit_segments(
    window: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of the marked segments, grouped by destination shard.

    Among identical segments in a chunk, only the earliest document's bytes are shuffled. The rest
    are duplicates regardless of what the shard finds, so they are salted and sent without their bytes.
    """
    for chunk in iter_chunks(batches):
        data, offsets = to_byte_buffer(chunk["text"])
        doc_ids, variants = chunk["doc_id"].to_numpy(), chunk["variant"].to_numpy()

        def extract_and_flag_duplicates(
            segments: _Segments,
        ) -> tuple[pa.Array, np.ndarray]:
            sizes = segments.windows + window - 1
            texts = binary_array(
                data[concat_ranges(segments.first, sizes)], lengths_to_offsets(sizes)
            )
            codes = texts.dictionary_encode().indices.to_numpy()
            return (
                texts,
                _min_doc_ids(codes, doc_ids[segments.row])[codes]
                < doc_ids[segments.row],
            )

        def build_batch(
            segments: _Segments, texts: pa.Array, is_duplicate: np.ndarray
        ) -> pa.RecordBatch:
            return bundle_by_shard(
                np.where(
                    is_duplicate, segments.anchor ^ segments.first, segments.anchor
                ),
                shards,
                route=np.where(is_duplicate, 0, segments.anchor).astype(np.int32),
                doc_id=doc_ids[segments.row],
                variant=variants[segments.row],
                start=(segments.first - offsets[segments.row]).astype(np.int32),
                windows=segments.windows.astype(np.int16),
                segment=pc.if_else(is_duplicate, b"", texts),
            )

        segments = _build_segments(data, offsets, window)
        for kind in (0, 1):
            marked = segments.only(_span_mask(chunk, offsets, kind)[segments.first])
            for batch_slice in split_by_size(
                marked.windows * window if kind else marked.windows + window, 1 << 21
            ):
                texts, is_duplicate = extract_and_flag_duplicates(
                    subset := marked.only(batch_slice)
                )
                if kind == 0:
                    yield build_batch(subset, texts, is_duplicate)
                    continue
                yield build_batch(
                    subset.only(is_duplicate),
                    texts.filter(is_duplicate),
                    is_duplicate[is_duplicate],
                )
                texts, is_duplicate = extract_and_flag_duplicates(
                    single_windows := subset.only(~is_duplicate).split(1)
                )
                hashes = np.fromiter(
                    map(xxhash.xxh3_64_intdigest, texts.to_pylist()),
                    np.uint64,
                    len(texts),
                )
                yield build_batch(
                    single_windows._replace(anchor=hashes.view(np.int64)),
                    texts,
                    is_duplicate,
                )


def _min_doc_id_per_window(
    segments: pa.Array, holders: np.ndarray, window: int
) -> np.ndarray:
    """For the window at each byte of ``segments``, return the smallest document id of any segment containing it.

    ``holders`` gives the document id of each segment.
    """
    data, offsets = to_byte_buffer(segments)
    suffixes = sort_suffixes(data, np.diff(offsets))
    group_starts = np.flatnonzero(suffixes.shared < window)
    group_min_ids = np.minimum.reduceat(
        np.repeat(holders, np.diff(offsets))[suffixes.starts], group_starts
    )
    min_ids = np.empty(len(data), np.int64)
    min_ids[suffixes.starts] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(data))
    )
    return min_ids


def _mark_duplicate_windows(window: int, shards: int, received: pa.Table) -> pa.Table:
    """Mark the byte ranges of windows that occur in an earlier document. A mark's kind is its row's variant."""
    route, doc_id, kind, start, windows = (
        unpacked(received, name)
        for name in ("route", "doc_id", "variant", "start", "windows")
    )
    texts = pc.list_flatten(received["segment"]).combine_chunks()
    sizes = pc.binary_length(texts).to_numpy()
    known_duplicates = np.flatnonzero(sizes == 0)
    pending = np.flatnonzero(sizes)
    dup_indices = [known_duplicates]
    dup_starts = [start[known_duplicates]]
    dup_counts = [windows[known_duplicates]]

    pending = pending[np.argsort(route[pending])]
    bounds = np.append(np.flatnonzero(changes(route[pending])), len(pending))
    for route_slice in split_by_size(
        np.diff(lengths_to_offsets(sizes[pending])[bounds]), _SYMBOLS_PER_TRANSFORM
    ):
        idx = pending[bounds[route_slice.start] : bounds[route_slice.stop]]
        encoded = texts.take(idx).dictionary_encode()
        codes = encoded.indices.to_numpy()
        min_ids = _min_doc_id_per_window(
            encoded.dictionary, _min_doc_ids(codes, doc_id[idx]), window
        )
        buffer_pos = concat_ranges(
            to_byte_buffer(encoded.dictionary)[1][codes], windows[idx]
        )
        segment_idx = np.repeat(idx, windows[idx])
        doc_pos = concat_ranges(start[idx], windows[idx])
        is_duplicate = min_ids[buffer_pos] < doc_id[segment_idx]
        run_starts = np.flatnonzero(changes(segment_idx, is_duplicate))
        is_duplicate_run = is_duplicate[run_starts]
        dup_indices.append(segment_idx[run_starts[is_duplicate_run]])
        dup_starts.append(doc_pos[run_starts[is_duplicate_run]])
        dup_counts.append(np.diff(run_starts, append=len(buffer_pos))[is_duplicate_run])

    idx = np.concatenate(dup_indices)
    mark_start = np.concatenate(dup_starts)
    return _marks(
        shards,
        doc_id[idx],
        kind[idx],
        mark_start,
        mark_start + np.concatenate(dup_counts) + window - 1,
    )


def _remove_marked_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        data, offsets = to_byte_buffer(chunk["text"])
        variants = chunk["variant"].to_numpy()
        row = parent_indices(
            pc.list_value_length(chunk["kinds"]).fill_null(0).to_numpy()
        )
        same_variant = chunk["kinds"].flatten().to_numpy() == variants[row]
        starts, stops = (
            chunk[name].flatten().to_numpy()[same_variant]
            for name in ("starts", "stops")
        )
        n_removed = np.bincount(row[same_variant], stops - starts, len(chunk)).astype(
            np.int64
        )
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        kept_bytes = data[~_span_mask(chunk, offsets, variants)]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": n_removed,
                "removed": list_array(
                    spans,
                    lengths_to_offsets(
                        np.bincount(row[same_variant], minlength=len(chunk))
                    ),
                ),
                "kept": binary_array(
                    kept_bytes, offsets - lengths_to_offsets(n_removed)
                ),
            }
        )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` byte spans and the ``kept``
    bytes for each row. ``kept`` is binary because a span may end mid-character. Matches are computed
    on the original input and never cross document boundaries. Repeats within one document are ignored.

    Null text is treated as empty, text shorter than the window is unchanged, and rows with a null id
    are dropped. Rows that share an id count as one document and are not deduplicated against each other.
    Long texts are not truncated, and other columns are ignored. Empty input returns no rows.
    """
    if not 1 <= window <= 1000:
        raise ValueError("window must be between 1 and 1,000 bytes")
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = partition_count(docs.sparkSession)
    shards = n_partitions * (1 + total_bytes // (n_partitions * _TEXT_BYTES_PER_SHARD))

    def apply_per_shard(
        df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` per shard. Shards are spread evenly over partitions and sorted, so a task loads one at a time."""
        sharded = df.withColumn(
            "partition", F.col("shard") % n_partitions
        ).repartitionById(n_partitions, "partition")
        sharded = sharded.groupBy("partition", "shard")
        return sharded.applyInArrow(lambda received: func(received), schema)

    def compute_spans(
        df: DataFrame, mark_func: Callable[[pa.Table], pa.Table], label: str
    ) -> DataFrame:
        return stored(
            apply_per_shard(
                apply_per_shard(df, mark_func, _MARKS), _merge_marks, _SPANS
            ),
            label,
        )

    anchors = texts.mapInArrow(partial(_emit_anchors, window, shards), _ANCHORS)
    candidates = compute_spans(
        anchors, partial(_mark_shared_windows, shards), "shared-anchors"
    )
    segments = texts.join(candidates, "doc_id").select("*", variant())
    segments = segments.mapInArrow(partial(_emit_segments, window, shards), _SEGMENTS)
    duplicates = compute_spans(
        segments, partial(_mark_duplicate_windows, window, shards), "repeated-passages"
    )
    return (
        texts.join(duplicates, "doc_id", "left")
        .select("*", variant())
        .mapInArrow(_remove_marked_spans, _RESULT)
    )
