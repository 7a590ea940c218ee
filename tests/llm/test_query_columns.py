"""Check the count and digest columns that queries derive from their operators against brute-force results."""

from __future__ import annotations

import os
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from rillwork.llm import queries
from tests.comparing import assert_rows_equal
from tests.llm.corpora import to_id_text_pairs, edge_case_corpus, table

TEXTS = dict(sorted(to_id_text_pairs(edge_case_corpus())))


@pytest.fixture(scope="module")
def data_dir(session, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(session, list(dict.fromkeys(edge_case_corpus()))).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    return str(corpus_dir)


def test_deduplicated_passages_span_counts_and_digests(session, data_dir):
    seen, expected = set(), []
    for doc_id, text in TEXTS.items():
        data = text.encode()
        windows = [data[pos : pos + 50] for pos in range(len(data) - 49)]
        removed_mask = np.zeros(len(data), bool)
        for pos, window in enumerate(windows):
            removed_mask[pos : pos + 50] |= window in seen
        seen.update(windows)
        n_spans = int(np.sum(np.diff(removed_mask.astype(int), prepend=0) == 1))
        retained = np.frombuffer(data, np.uint8)[~removed_mask]
        expected.append(
            (
                doc_id,
                len(data),
                int(removed_mask.sum()),
                n_spans,
                sha256(retained.tobytes()).hexdigest(),
            )
        )
    assert_rows_equal(queries.deduplicated_passages(session, data_dir), expected)


def test_packed_pieces_checksums_and_offsets(session, data_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = []
    next_offsets = {}
    for doc_id, text in TEXTS.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, stop in enumerate(reversed(range(len(token_ids), 0, -1024))):
            piece_tokens = token_ids[max(stop - 1024, 0) : stop]
            expected.append(
                (
                    doc_id,
                    piece,
                    stop - len(piece_tokens),
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    actual = sorted(
        queries.packed_pieces(session, data_dir).collect(), key=lambda row: row.offset
    )
    assert_rows_equal(
        [
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in actual
        ],
        expected,
    )
    for row in actual:
        assert row.offset == next_offsets.get(row.sequence_id, 0) <= 1024 - row.length
        next_offsets[row.sequence_id] = row.offset + row.length
