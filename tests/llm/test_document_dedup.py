from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillwork.llm import near_dedup
from rillwork.llm.arrays import binary_to_matrix
from rillwork.llm.exact_dedup import find_exact_duplicates
from rillwork.llm.minhash import JaccardSimilarity
from rillwork.llm.near_dedup import find_near_duplicates
from rillwork.llm.queries import near_duplicates
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    apply_random_edits,
    to_id_text_pairs,
    edge_case_corpus,
    generate_prose,
    table,
)


@pytest.mark.parametrize(("fan_in", "partitions"), [(2, 11), (16, 1)])
def test_exact_dedup_keeps_min_id_at_any_tree_depth(session, fan_in, partitions):
    rows = edge_case_corpus()
    normalized = [
        (doc_id, re.sub(r"[ \t-\r]+", " ", text))
        for doc_id, text in to_id_text_pairs(rows)
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in normalized:
        ids_by_text[text].append(doc_id)
    expected = [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert_rows_equal(
        find_exact_duplicates(table(session, rows).repartition(partitions), fan_in),
        expected,
    )


def _expected_components(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in to_id_text_pairs(rows):
        words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted([labels[left], labels[right]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], doc_id == labels[doc_id])
        for doc_id, _ in to_id_text_pairs(rows)
    ]


def test_near_duplicate_components_match_brute_force(session):
    assert_rows_equal(
        find_near_duplicates(table(session, edge_case_corpus())),
        _expected_components(edge_case_corpus(), 5, 80),
    )


def test_near_duplicates_query_matches_brute_force_on_bigrams(session, tmp_path):
    table(session, edge_case_corpus()).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        near_duplicates(session, str(tmp_path)),
        _expected_components(edge_case_corpus(), 2, 80),
    )


@pytest.mark.parametrize("crowded_outsiders", [2, 64])
def test_tiled_comparison_finds_pairs_missed_by_pivots(
    session, monkeypatch, crowded_outsiders
):
    """Every bucket of the last two documents contains a document with a smaller ID that is similar to neither."""
    monkeypatch.setattr(near_dedup, "_TILE_SIDE", 4)
    monkeypatch.setattr(near_dedup, "_CROWDED_OUTSIDERS", crowded_outsiders)
    rng = random.Random(0)
    shared_words = [f"core{i}" for i in range(80)]
    texts = [
        " ".join(shared_words + [f"own{doc}-{i}" for i in range(rng.randint(9, 16))])
        for doc in range(60)
    ]
    texts += [
        " ".join(shared_words + [f"last{doc}-{i}" for i in range(10)])
        for doc in range(2)
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    assert_rows_equal(
        find_near_duplicates(table(session, rows), JaccardSimilarity(1)),
        _expected_components(rows, 1, 80),
    )


def test_templated_pages_avoid_all_pairs_comparison(session, monkeypatch):
    """Pages with 200 template and 40 body words are 71% similar. The last ten are near duplicates of the prior ten."""
    rng = random.Random(0)
    template = [f"menu{n}" for n in range(200)]
    counts = Counter()
    original_stored = near_dedup.stored
    bodies = [[f"w{rng.randrange(1000)}" for _ in range(40)] for _ in range(1990)]
    bodies += [[*words[:-5], *"abcde"] for words in bodies[-10:]]

    def store_and_count(df, label):
        df = original_stored(df, label)
        counts[label] += (
            df.select(F.explode("partners")) if label == "survivors" else df
        ).count()
        return df

    monkeypatch.setattr(near_dedup, "stored", store_and_count)
    docs_df = table(
        session,
        [
            (doc_id, " ".join(template + words), None)
            for doc_id, words in enumerate(bodies)
        ],
    )
    dropped_df = (
        find_near_duplicates(docs_df, JaccardSimilarity(2))
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )
    assert_rows_equal(
        dropped_df, [(doc_id, doc_id - 10) for doc_id in range(1990, 2000)]
    )
    assert counts["survivors"] + counts["plausible-pairs"] < 10 * len(bodies)


def test_transitive_matches_form_one_component(session):
    rng = random.Random(2)
    texts = [generate_prose(rng, 200)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 7))
    rows = [
        (doc_id, text, None)
        for doc_id, text in zip(rng.sample(range(99), len(texts)), texts)
    ]
    expected = _expected_components(rows, 2, 80)
    assert sum(is_kept for *_, is_kept in expected) == 1
    assert_rows_equal(
        find_near_duplicates(table(session, rows), JaccardSimilarity(2)), expected
    )


@pytest.mark.parametrize(("own_words", "survivors"), [(10, 2000), (40, 20)])
def test_posterior_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    own_words, survivors
):
    texts = [
        " ".join(
            [f"{pair}-{n}" for n in range(80)]
            + [f"{pair}{side}{n}" for n in range(own_words)]
        )
        for side in "ab"
        for pair in range(2000)
    ]
    similarity = JaccardSimilarity(1)
    left_indices = np.arange(2000)
    sketches = pa.concat_batches(
        list(
            similarity.sketch([pa.record_batch({"doc_id": range(4000), "text": texts})])
        )
    )
    signatures = binary_to_matrix(sketches["signature"], np.uint8)
    sizes = sketches["n_shingles"].to_numpy()
    n_candidates = len(
        similarity.plausible(signatures, sizes, left_indices, left_indices + 2000)
    )
    buckets = sketches["buckets"].flatten().to_numpy().reshape(2, 2000, -1)
    if own_words == 10:
        assert (
            n_candidates == survivors and (buckets[0] == buckets[1]).any(axis=1).all()
        )
    else:
        assert n_candidates < survivors


@pytest.mark.parametrize("find", [find_exact_duplicates, find_near_duplicates])
def test_empty_input_returns_no_rows(session, find):
    assert find(table(session, [])).collect() == []
