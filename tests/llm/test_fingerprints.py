from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rillwork.llm.fingerprints import (
    STOP_WORDS,
    SpotSigs,
    fingerprint_documents,
    likeness,
    match_fingerprints,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import to_id_text_pairs, edge_case_corpus, generate_prose, table


def _spot_signatures(text, chain=2, distance=1):
    words = re.findall(r"[^\W_]+", text.lower())
    starts = [i for i, word in enumerate(words) if word in STOP_WORDS] or range(
        len(words)
    )
    following = (
        [word for word in words[i + 1 : i + 200] if word not in STOP_WORDS]
        for i in starts
    )
    return frozenset(
        (words[i], *rest[distance - 1 :: distance][:chain])
        for i, rest in zip(starts, following)
    )


@pytest.mark.parametrize(("chain", "distance"), [(2, 1), (3, 2)])
def test_fingerprint_uniquely_identifies_spot_signature_set(session, chain, distance):
    rows = edge_case_corpus()
    actual = fingerprint_documents(
        table(session, rows), SpotSigs(chain=chain, distance=distance)
    ).collect()
    signatures = {
        doc_id: _spot_signatures(text, chain, distance)
        for doc_id, text in to_id_text_pairs(rows)
    }
    expected_sizes = [
        (doc_id, len(signatures[doc_id])) for doc_id, _ in to_id_text_pairs(rows)
    ]
    assert_rows_equal(
        [(row.doc_id, len(row.signatures)) for row in actual], expected_sizes
    )
    assert len({(row.fingerprint, signatures[row.doc_id]) for row in actual}) == len(
        set(signatures.values())
    )
    assert len({row.fingerprint for row in actual}) == len(set(signatures.values()))


def test_similarity_ignores_boilerplate_and_reflects_text_overlap(session):
    rng = random.Random(0)
    text = generate_prose(rng, 400)
    unrelated = generate_prose(rng, 400)
    half_shared = text[: len(text) // 2] + unrelated[: len(unrelated) // 2]
    pairs = [
        (text, f"Home | News | Contact\n{text}"),
        (text, half_shared),
        (text, unrelated),
        (None, ""),
        (None, text),
    ]
    left, right = (SpotSigs().signatures(F.col(name)) for name in "ab")
    pairs_df = session.createDataFrame(pairs, "a STRING, b STRING")
    actual = [row[0] for row in pairs_df.select(likeness(left, right)).collect()]
    assert actual == [1.0, pytest.approx(1 / 3, abs=0.08), 0.0, 1.0, 0.0]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_index_finds_all_matches(session, threshold):
    rows = edge_case_corpus()
    query_rows = rows[::3]

    def group_by_signatures(docs):
        ids_by_signatures = defaultdict(list)
        for doc_id, text in to_id_text_pairs(docs):
            ids_by_signatures[_spot_signatures(text)].append(doc_id)
        return [
            (signatures, min(ids), len(ids))
            for signatures, ids in ids_by_signatures.items()
            if signatures
        ]

    indexed_groups = group_by_signatures(rows)
    expected = [
        (query_id, doc_id, n_queries, n_documents, similarity)
        for query, query_id, n_queries in group_by_signatures(query_rows)
        for signatures, doc_id, n_documents in indexed_groups
        if (similarity := len(query & signatures) / len(query | signatures))
        >= threshold
    ]
    queries_df, fingerprints_df = (
        fingerprint_documents(table(session, docs)) for docs in (query_rows, rows)
    )
    assert_rows_equal(
        match_fingerprints(queries_df, fingerprints_df, threshold), expected
    )


def test_positional_filter_keeps_matches_at_threshold(session):
    rng = random.Random(0)
    sets = list(
        {frozenset(rng.sample(range(11), rng.randint(1, 11))) for _ in range(300)}
    )
    fingerprints_df = table(
        session,
        list(enumerate(map(sorted, sets))),
        "doc_id BIGINT, signatures ARRAY<INT>",
    )
    pairs = [
        (i, j, 1, 1, len(left & right) / len(left | right))
        for i, left in enumerate(sets)
        for j, right in enumerate(sets)
    ]
    assert sum(pair[-1] == 0.8 for pair in pairs) > 20
    assert_rows_equal(
        match_fingerprints(fingerprints_df, fingerprints_df, 0.8),
        [pair for pair in pairs if pair[-1] >= 0.8],
    )


def test_empty_input_returns_no_rows(session):
    empty_df = fingerprint_documents(table(session, []))
    assert empty_df.collect() == match_fingerprints(empty_df, empty_df).collect() == []
