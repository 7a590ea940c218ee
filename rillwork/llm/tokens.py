"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rillwork.llm.arrays import (
    binary_array,
    to_byte_buffer,
    iter_chunks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from rillwork.llm.corpus import select_texts

_PIECE_SCHEMA = "piece INT, start BIGINT, length BIGINT, ids BINARY"
_TOKEN_ID_DTYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization regex, and the printable bytes that its vocabularies map to themselves.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LONG_RUN_BYTES = 1024


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return the merge ranks of a plain byte-level BPE whose ids follow merge order, or None for other tokenizers."""
    pre_tok = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    extras = [definition.get(step) for step in ("normalizer", "truncation", "padding")]
    extras += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    extras += [
        pre_tok.get("add_prefix_space"),
        *(not token["special"] for token in definition.get("added_tokens", [])),
    ]
    if (
        any(extras)
        or pre_tok.get("type") != "ByteLevel"
        or not pre_tok.get("use_regex", True)
        or "merges" not in model
    ):
        return None
    non_printable = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    tokens = [
        *map(chr, _VISIBLE_BYTES),
        *map(chr, range(256, 256 + len(non_printable))),
    ]
    tokens += ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if [model["vocab"].get(token) for token in tokens] != list(range(len(tokens))):
        return None
    byte_decoder = dict(enumerate(non_printable, 256))
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }


def _has_long_run(texts: pa.Array) -> np.ndarray:
    """Flag texts with a run of about 2 KB that is all whitespace or all non-whitespace. May flag other texts too."""
    data, offsets = to_byte_buffer(texts)
    is_whitespace = (data[: len(data) - len(data) % _LONG_RUN_BYTES] <= 0x20).reshape(
        -1, _LONG_RUN_BYTES
    )
    starts = (
        np.flatnonzero(is_whitespace.all(axis=1) | ~is_whitespace.any(axis=1))
        * _LONG_RUN_BYTES
    )
    return (
        np.bincount(np.searchsorted(offsets, starts, "right") - 1, minlength=len(texts))
        > 0
    )


class _Encoder:
    """Encodes text to the same token ids as the ``tokenizers`` library.

    For a plain byte-level BPE, ``tiktoken`` produces the same ids several times faster. It is bypassed
    only for texts with very long runs, where its running time is quadratic in the run length, and for
    texts that contain a special token.
    """

    def __init__(self, definition: str, spell_special: bool) -> None:
        self._definition = definition
        self._spell_special = spell_special
        self._general = None
        self._fast = None
        config = json.loads(definition)
        self._special = [token["content"] for token in config.get("added_tokens", [])]
        if ranks := _merge_ranks(config):
            self._fast = tiktoken.Encoding(
                "own",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets, including the final end offset."""
        encoded = [
            (
                self._fast.encode_to_numpy(text, disallowed_special=())
                if self._fast
                and not has_long_run
                and not any(token in text for token in self._special)
                else self._encode_generally(text)
            )
            for text, has_long_run in zip(texts.to_pylist(), _has_long_run(texts))
        ]
        return np.concatenate(encoded, dtype=_TOKEN_ID_DTYPE), lengths_to_offsets(
            list(map(len, encoded))
        )

    def _encode_generally(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.encode_special_tokens = self._spell_special
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, spell_special: bool) -> _Encoder:
    """Return a cached encoder, so each worker builds the vocabulary once and reuses it across tasks."""
    return _Encoder(definition, spell_special)


def _cut(
    shipped: Broadcast,
    spell_special: bool,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = _get_encoder(shipped.value, spell_special)
    for chunk in iter_chunks(batches):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        row = parent_indices(n_pieces)
        piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        stop = doc_lengths[row] - (n_pieces[row] - 1 - piece) * capacity
        length = np.minimum(stop, capacity)
        packed_ids = binary_array(
            ids, lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize
        )
        passthrough = chunk.drop_columns("text").take(row)
        yield pa.record_batch(
            [
                *passthrough.columns,
                piece.astype(np.int32),
                stop - length,
                length,
                packed_ids,
            ],
            [*passthrough.column_names, "piece", "start", "length", "ids"],
        )


def tokenize_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    spell_special: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most ``capacity`` tokens.

    The output has ``doc_id``, any ``carried`` passthrough columns, ``piece``, its ``start`` offset in the
    document, ``length`` and ``ids`` (little-endian uint32). ``end_id`` is appended to each document's tokens.
    Only documents longer than ``capacity`` are split, and only the first piece may be shorter than that.
    ``tokenizer_path`` is a ``tokenizers`` JSON file readable from the driver. A special token's string in
    the text is encoded as that token, unless ``spell_special`` is set to encode it as ordinary text.

    Null or empty text produces one piece containing only ``end_id``. Rows with a null id are dropped,
    and duplicate rows produce duplicate pieces. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    definition_broadcast = docs.sparkSession.sparkContext.broadcast(definition)
    texts = select_texts(docs, *carried)
    schema = f"{texts.drop('text').schema.toDDL()}, {_PIECE_SCHEMA}"
    return texts.mapInArrow(
        partial(_cut, definition_broadcast, spell_special, capacity, end_id), schema
    )
