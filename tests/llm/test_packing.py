from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from rillwork.llm.packing import (
    assemble_sequences,
    bin_patterns,
    find_best_fill,
    pack_pieces,
)
from rillwork.llm.queries import packed_pieces
from rillwork.llm.tokens import default_tokenizer_path, tokenize_documents
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    to_id_text_pairs,
    edge_case_corpus,
    table,
    with_colliding_columns,
)


def _total(length_counts):
    return sum(length * n for length, n in length_counts.items())


def test_best_fill_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        available, capacity = {
            rng.randint(1, 40): rng.randint(1, 5) for _ in range(rng.randint(0, 4))
        }, rng.randint(0, 90)
        totals = (
            _total(dict(zip(available, counts)))
            for counts in product(*(range(n + 1) for n in available.values()))
        )
        best_fill = find_best_fill(available, capacity)
        assert best_fill <= Counter(available) and _total(best_fill) == max(
            total for total in totals if total <= capacity
        )


def test_packs_billions_of_pieces_with_few_patterns_and_minimal_padding():
    counts = {length: round(1e9 * math.exp(-length / 400)) for length in range(1, 1024)}
    patterns = list(bin_patterns(counts, 1024))
    packed_counts = Counter()
    for pattern, n_bins in patterns:
        assert _total(pattern) <= 1024
        packed_counts.update({length: n * n_bins for length, n in pattern.items()})
    assert packed_counts == counts and len(patterns) < 10_000
    assert sum(n_bins for _, n_bins in patterns) < 1.001 * _total(counts) / 1024


@pytest.mark.parametrize(
    ("file_name", "spelt"),
    [
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
def test_token_ids_match_reference_tokenizer(session, file_name, spelt):
    path = os.path.join(os.path.dirname(default_tokenizer_path()), file_name)
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "'s",
        "'",
        "a",
        "É",
        "1",
        "!",
        "😀",
        "<|endoftext|>",
    ]
    rows = edge_case_corpus() + [
        (10**6 + n, "".join(rng.choices(fragments, k=30)), None) for n in range(300)
    ]
    rows += [(-1, "ab" * 50_000, None), (-2, " " * 50_000 + "a", None)]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    if spelt:
        tokenizer.encode_special_tokens = True
    for doc_id, text in to_id_text_pairs(rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        boundaries = [0, *reversed(range(len(ids), 0, -64))]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    stop - start,
                    np.array(ids[start:stop], "<u4").tobytes(),
                )
            )
    assert_rows_equal(
        tokenize_documents(table(session, rows), 64, 2, path, spell_special=spelt),
        expected,
    )


def test_query_checksums_match_unmodified_tokenizer(session, tmp_path):
    rows = [*edge_case_corpus(), (10**6, "a <|endoftext|> b", None)]
    tokenizer_path = default_tokenizer_path()
    expected = []
    table(session, rows).write.parquet(f"{tmp_path}/documents.parquet")
    encode = Tokenizer.from_file(tokenizer_path).encode
    for doc_id, text in to_id_text_pairs(rows):
        ids = np.array([*encode(text, add_special_tokens=False).ids, 2], "<u4")
        boundaries = [0, *reversed(range(len(ids), 0, -1024))]
        expected += [
            (doc_id, n, a, b - a, zlib.crc32(ids[a:b]))
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert_rows_equal(
        packed_pieces(session, str(tmp_path)).drop("sequence_id", "offset"), expected
    )


def test_packed_sequences_are_contiguous_dense_and_lossless(session):
    pieces_df = tokenize_documents(table(session, edge_case_corpus()), 128, 2)
    packed_df = pack_pieces(with_colliding_columns(pieces_df), 128)
    assert_rows_equal(packed_df.select(*pieces_df.columns), pieces_df)
    sequences = defaultdict(bytes)
    for row in packed_df.orderBy("offset").collect():
        assert 4 * row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) == 4 * 128
    assert len(sequences) <= 1.02 * sum(map(len, sequences.values())) / (4 * 128)
    assert_rows_equal(
        assemble_sequences(packed_df).select("sequence_id", "ids"), sequences.items()
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(session, length):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(
            session.createDataFrame(
                [(1, 0, length)], "doc_id LONG, piece INT, length LONG"
            ),
            8,
        )


def test_empty_input_returns_no_rows(session):
    assert pack_pieces(tokenize_documents(table(session, []), 8, 2), 8).collect() == []
