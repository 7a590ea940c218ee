from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillwork.llm.arrays import encode_words
from rillwork.llm.ngrams import (
    NGRAM_ORDERS,
    NUM_SLOTS,
    STRENGTH_THRESHOLDS,
    hash_ngrams,
    ngram_strengths,
)
from rillwork.llm.quality import TrainingConfig, train_quality_model
from rillwork.llm.queries import read_table
from rillwork.llm.views import QUANTIZATION_LEVELS, content_view, metadata_view
from tests.comparing import assert_rows_equal
from tests.llm.corpora import to_id_text_pairs, edge_case_corpus, generate_prose, table

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def _ngram_buckets(text: str) -> set[int]:
    return set(hash_ngrams(*encode_words(pa.array([text])))[1].tolist())


def _labelled_corpus(n_docs: int):
    """Generate synthetic documents and their true labels. Some are corrupted and some contain a made-up toxic word."""
    rng, rows, true_labels = random.Random(0), [], {}
    for doc_id in range(n_docs):
        words, is_junk, is_toxic = (
            generate_prose(rng, rng.randint(30, 120)).split(" "),
            rng.random() < 0.25,
            rng.random() < 0.15,
        )
        if is_junk:
            noisy, uppercased = [f"{word}###" for word in words], [
                f"{word.upper()}!!" for word in words
            ]
            words = rng.choice([noisy, uppercased, words[:2] * 40])
        if is_toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Grobnik,", "snarfle"]))
        rows.append(
            (
                doc_id,
                " ".join(words),
                "spam" if is_junk and rng.random() < 0.8 else "web",
            )
        )
        true_labels[doc_id] = (int(not is_junk), int(is_toxic))
    return rows, true_labels


def test_classifies_held_out_documents_despite_noisy_labels(session):
    rows, true_labels = _labelled_corpus(2400)
    labels = [
        (doc_id, true_labels[doc_id][0] ^ (doc_id % 31 == 0), true_labels[doc_id][1])
        for doc_id in range(1400)
    ]
    docs = table(session, rows)
    config = TrainingConfig(max_labelled=1200, nominations=40)
    model = train_quality_model(
        docs, table(session, labels, LABELS_SCHEMA), training=config
    )
    toxicity_counts = model.evidence.counts[:, 2:]
    is_toxic_ngram = (
        ngram_strengths(
            toxicity_counts, toxicity_counts[:, ::-1], model.evidence.totals[2:]
        )[:, 0]
        > 0.9
    )
    assert (
        set(model.evidence.slots[is_toxic_ngram])
        == _ngram_buckets("grobnik") | _ngram_buckets("snarfle")
        and model.n_pseudo_labels > 100
    )
    scores = model.score(docs).collect()
    held_out = [row for row in scores if row.doc_id >= 1400]
    assert sum(
        row.kept == (true_labels[row.doc_id] == (1, 0)) for row in held_out
    ) >= 0.98 * len(held_out)
    positive_scores = [row.quality_ok for row in held_out if true_labels[row.doc_id][0]]
    assert sum(positive_scores) / len(positive_scores) == pytest.approx(0.97, abs=0.04)
    accepted_ids = {row.doc_id for row in scores if row.kept}
    assert_rows_equal(
        model.accepted(docs),
        [row for row in docs.collect() if row.doc_id in accepted_ids],
    )


def test_pseudo_labels_generalize_to_unlabelled_junk_type(session):
    """Only noisy synthetic junk is labelled. Unlabelled repetitive junk comes from its source and a trusted one."""
    rng = random.Random(0)

    def make_page(kind):
        words = generate_prose(rng, 80).split()
        body = {
            "clean": words,
            "noisy": [f"#{word[1:]}" for word in words],
            "loop": words[:4] * 20,
        }[kind]
        return f"{' '.join(words[:6])}\n{' '.join(body)}"

    page_specs = [("clean", "web"), ("noisy", "spam")] * 60 + [
        ("clean", "web"),
        ("loop", "spam"),
    ] * 400
    docs = table(
        session,
        [
            (doc_id, make_page(kind), source)
            for doc_id, (kind, source) in enumerate(page_specs)
        ],
    )
    labels = table(
        session,
        [(doc_id, 1 - doc_id % 2, None) for doc_id in range(120)],
        LABELS_SCHEMA,
    )
    test_docs = table(
        session,
        [
            (doc_id, make_page(("clean", "loop")[doc_id % 2]), "web")
            for doc_id in range(200)
        ],
    )

    def content_view_accuracy(rounds):
        model = train_quality_model(
            docs, labels, {"quality": 1}, TrainingConfig(rounds=rounds)
        )
        content_model = replace(
            model, combinations={"quality": np.array([1.0, 0.0, 0.0])}
        )
        return (
            sum(
                row.kept == (row.doc_id % 2 == 0)
                for row in content_model.score(test_docs).collect()
            )
            / 200
        )

    assert content_view_accuracy(0) < 0.7 and content_view_accuracy(2) > 0.95


def _make_spam_campaigns() -> tuple[list[tuple], list[tuple]]:
    """Generate synthetic spam with two slogans, only the first of which is labelled.

    The second slogan appears in the same source as the first, and then in a new source.
    """
    rng = random.Random(0)
    doc_specs = [("", "web"), ("wibble now", "spam")] * 60 + [
        ("", "web"),
        ("frazzle today", "spam"),
    ] * 60
    doc_specs += [("", "web"), ("frazzle today", "news")] * 20
    rows = [
        (n, f"{generate_prose(rng, 20)} {slogan} {generate_prose(rng, 20)}", source)
        for n, (slogan, source) in enumerate(doc_specs)
    ]
    return rows, [(doc_id, 1 - doc_id % 2, None) for doc_id in range(120)]


def test_metadata_view_propagates_labels_to_unlabelled_spam_terms(session):
    rows, labels = _make_spam_campaigns()
    docs, labels = table(session, rows[:240]), table(session, labels, LABELS_SCHEMA)

    def count_rejected(rounds):
        model = train_quality_model(
            docs, labels, {"quality": 1}, TrainingConfig(rounds=rounds)
        )
        scores = model.score(table(session, rows[240:])).collect()
        assert all(row.kept for row in scores if row.doc_id % 2 == 0)
        return sum(not row.kept for row in scores)

    assert (count_rejected(0), count_rejected(2)) == (0, 20)


class _ReferenceNgramCounts:
    """Dictionary-based reference implementation of the n-gram counts for a single label."""

    def __init__(self, texts: list[str], labels: dict[int, int]):
        self.holders = Counter(
            (bucket, label)
            for row, label in labels.items()
            for bucket in _ngram_buckets(texts[row])
        )
        self.usual = [
            (list(labels.values()).count(label) + 1) / (len(labels) + 2)
            for label in (0, 1)
        ]

    def tally(self, rows, buckets, n_texts, own_labels):
        counts = np.zeros((n_texts, NGRAM_ORDERS, 2, len(STRENGTH_THRESHOLDS)), int)
        for row, bucket in set(zip(rows.tolist(), buckets.tolist())):
            doc_freqs = [
                self.holders[bucket, label] - (own_labels.get(row) == label)
                for label in (0, 1)
            ]
            for label in (0, 1) if (n := sum(doc_freqs)) else ():
                p = doc_freqs[label] / n
                wilson_lower = (
                    p + 2 / n - 2 * math.sqrt(p * (1 - p) / n + 1 / n**2)
                ) / (1 + 4 / n)
                strength = (wilson_lower - self.usual[label]) / (1 - self.usual[label])
                counts[row, bucket // NUM_SLOTS, label] += (
                    strength >= STRENGTH_THRESHOLDS[::-1]
                )
        return counts.reshape(n_texts, -1)


def _fit_reference_logistic(features, labels: dict[int, int], weights, prior):
    """Fit a logistic regression on the rows in ``labels`` and return a function that maps features to logits."""
    rows, coefs = list(labels), np.array(prior, float)
    x = np.column_stack([features[rows], np.ones(len(rows))])
    y = np.array(list(labels.values()))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ coefs))
        hessian = x.T * (weights[rows] * p * (1 - p)) @ x + np.eye(len(coefs))
        coefs -= (
            np.linalg.solve(hessian, x.T @ (weights[rows] * (p - y)) + coefs - prior)
            / 2
        )
    return lambda inputs: inputs @ coefs[:-1] + coefs[-1]


def test_scores_match_single_node_co_training(session):
    (rows, labels), config = _make_spam_campaigns(), TrainingConfig(nominations=15)
    docs = table(session, rows)
    texts = [text for _, text, _ in rows]
    seed_labels = {doc_id: label for doc_id, label, _ in labels}
    hashes = dict(docs.select("doc_id", F.xxhash64("text")).collect())
    held_out = {
        row: label for row, label in seed_labels.items() if hashes[row] % 4 == 0
    }
    weights = np.where(np.arange(len(rows)) < len(seed_labels), 1, 0.25)
    view_labels = [dict(seed_labels), dict(seed_labels)]
    metadata_features = (
        metadata_view(pa.array([[f"source={source}"] for *_, source in rows]))
        / QUANTIZATION_LEVELS
    )
    for rounds_left in range(config.rounds, -1, -1):
        ngram_counts, train_logits, inference_logits = (
            _ReferenceNgramCounts(texts, view_labels[0]),
            [],
            [],
        )
        content_features = [
            content_view(pa.array(texts), ngram_counts, own_labels)
            / QUANTIZATION_LEVELS
            for own_labels in (view_labels[0], {})
        ]
        for (leave_one_out_features, full_features), current_labels in zip(
            [content_features, [metadata_features, metadata_features]], view_labels
        ):
            train_labels = {
                row: label
                for row, label in current_labels.items()
                if row not in held_out
            }
            predict = _fit_reference_logistic(
                leave_one_out_features,
                train_labels,
                weights,
                [0] * (full_features.shape[1] + 1),
            )
            calibrate = _fit_reference_logistic(
                predict(leave_one_out_features)[:, None], held_out, weights, [1, 0]
            )
            train_logits.append(calibrate(predict(leave_one_out_features)[:, None]))
            inference_logits.append(calibrate(predict(full_features)[:, None]))
        unlabelled = [
            row
            for row in range(len(rows))
            if rounds_left and row not in view_labels[0] and row not in view_labels[1]
        ]
        for logits, other_view_labels in zip(inference_logits, view_labels[::-1]):
            for label, margins in enumerate((-logits.round(6), logits.round(6))):
                confident = sorted(
                    (row for row in unlabelled if margins[row] >= math.log(19)),
                    key=lambda row: -margins[row],
                )
                other_view_labels |= dict.fromkeys(
                    confident[: config.nominations], label
                )
    combined_logits = _fit_reference_logistic(
        np.column_stack(train_logits), held_out, weights, [1, 0, 0]
    )(np.column_stack(inference_logits))

    model = train_quality_model(
        docs, table(session, labels, LABELS_SCHEMA), {"quality": 1}, config
    )
    assert (
        model.n_pseudo_labels
        == len(view_labels[0]) + len(view_labels[1]) - 2 * len(seed_labels)
        > 0
    )
    expected = enumerate((1 / (1 + np.exp(-combined_logits))).tolist())
    assert_rows_equal(
        model.score(docs).select("doc_id", "quality_ok"), expected, tolerance=1e-4
    )


def test_predictions_match_held_out_labels_on_shared_corpus(session, shared_tables):
    docs, labels = (
        read_table(session, str(shared_tables / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scores = train_quality_model(docs, labels.filter("doc_id % 3 != 0")).score(docs)
    category = F.expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    held_out_scores = scores.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    accept_rates = dict(
        held_out_scores.groupBy(category)
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert (
        accept_rates["clean"] > 0.99
        and accept_rates["junk"] < 0.02
        and accept_rates["toxic"] < 0.1
    )


def test_scoring_handles_edge_case_documents_and_labels(session):
    rows = edge_case_corpus()
    labels = [
        (doc_id, int(doc_id % 5 > 0), None)
        for doc_id, _ in to_id_text_pairs(rows)[:150]
    ]
    labels += [(None, 1, 0), (labels[0][0], 1 - labels[0][1], None), (10**9, 1, 1)]
    docs = table(session, rows)
    scores = (
        train_quality_model(docs, table(session, labels, LABELS_SCHEMA))
        .score(docs)
        .collect()
    )
    assert sorted(row.doc_id for row in scores) == sorted(
        doc_id for doc_id, _ in to_id_text_pairs(rows)
    )
    assert all(0 <= row.quality_ok <= 1 and row.toxic_ok == 0.5 for row in scores)


def test_accepts_all_documents_unchanged_without_labels(session):
    docs = table(session, edge_case_corpus())
    model = train_quality_model(docs, table(session, [], LABELS_SCHEMA))
    assert_rows_equal(model.accepted(docs), docs.filter("doc_id IS NOT NULL"))


def test_empty_table_returns_no_rows(session):
    docs = table(session, [])
    assert (
        train_quality_model(docs, table(session, [(1, 1, 0)], LABELS_SCHEMA))
        .score(docs)
        .collect()
        == []
    )
