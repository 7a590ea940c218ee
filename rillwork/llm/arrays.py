"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of items whose sizes add up to at most ``limit``. A larger item is a run of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole documents, a few megabytes at a time, which bounds a task's working memory."""
    for batch in batches:
        for run in split_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 64, CHUNK_BYTES
        ):
            yield batch[run]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """A non-empty column of equally long byte strings as the rows of a matrix."""
    return to_byte_buffer(column)[0].view(dtype).reshape(len(column), -1)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return binary_array(
        matrix, np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """``lengths[i]`` numbers from ``starts[i]`` on, for every i, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of lists with these lengths, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it in any column. The first row does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers, with the constants of SplitMix64."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words between ASCII white space, each word's number among them, and each text's word count."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.greater(pc.binary_length(flat), 0)
    rows = parent_indices(pc.list_value_length(pieces).to_numpy())[
        is_word.to_numpy(zero_copy_only=False)
    ]
    encoded = flat.filter(is_word).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.bincount(rows, minlength=len(texts)),
    )


def bundle_by_shard(
    routes: np.ndarray, shards: int, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Entries bundled as one row of lists per shard, which is far cheaper to shuffle than a row per entry."""
    shard = (mixed(routes) % np.uint64(shards)).astype(np.min_scalar_type(shards))
    order = np.argsort(shard, kind="stable")
    firsts = np.flatnonzero(changes(shard[order]))
    offsets = np.append(firsts, len(order))
    lists = {
        name: list_array(pa.array(column).take(order), offsets)
        for name, column in columns.items()
    }
    return pa.record_batch({"shard": shard[order[firsts]].astype(np.int32), **lists})


def unpacked(table: pa.Table, name: str) -> np.ndarray:
    """One numeric column of all the entries that a shard received."""
    return pc.list_flatten(table[name]).to_numpy()
