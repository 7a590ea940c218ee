from __future__ import annotations

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest

from rillwork.llm import substring_dedup
from rillwork.llm.bwt import sort_suffixes
from rillwork.llm.queries import deduplicated_passages
from rillwork.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_rows_equal
from tests.llm.corpora import to_id_text_pairs, edge_case_corpus, table


def _expected(rows, window):
    texts = [(doc_id, text.encode()) for doc_id, text in to_id_text_pairs(rows)]
    first_doc_ids = {}
    for doc_id, text in sorted(texts, reverse=True):
        first_doc_ids.update(
            (text[pos : pos + window], doc_id) for pos in range(len(text) - window + 1)
        )
    for doc_id, text in texts:
        removed_mask = [False] * len(text)
        for pos in range(len(text) - window + 1):
            if first_doc_ids[text[pos : pos + window]] < doc_id:
                removed_mask[pos : pos + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        retained = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removed_mask), [
            {"start": run[0], "stop": run[-1] + 1} for run in runs
        ], retained


@pytest.mark.parametrize("alphabet", [1, 2, 5, 256])
def test_sort_suffixes_returns_suffix_and_lcp_arrays(alphabet):
    rng = random.Random(alphabet)
    for _ in range(40):
        lengths = rng.choices([0, 1, 5, 30, 300], k=rng.randint(0, 9))
        strings = [bytes(rng.choices(range(alphabet), k=length)) for length in lengths]
        suffixes = [string[pos:] for string in strings for pos in range(len(string))]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        lcp = [
            len(os.path.commonprefix([suffixes[a], suffixes[b]]))
            for a, b in zip(order, order[1:])
        ]
        actual = sort_suffixes(
            np.frombuffer(b"".join(strings), np.uint8), np.array(lengths, int)
        )
        assert (
            actual.starts.tolist() == order
            and actual.shared.tolist() == [0, *lcp][: len(order)]
        )


@pytest.mark.parametrize("window", [50, 7, 1])
def test_removes_substrings_seen_in_earlier_documents(session, window):
    rows = [
        *edge_case_corpus(),
        (10**6, "ab " * 40 + "the same id", None),
        (10**6, "the same id, " + "ab " * 30, None),
    ]
    assert_rows_equal(
        remove_repeated_passages(table(session, rows), window), _expected(rows, window)
    )


@pytest.mark.parametrize("limit", ["_CROWDED_IN_CHUNK", "_CROWDED_IN_ALL"])
def test_skewed_anchors_produce_same_spans(session, monkeypatch, limit):
    monkeypatch.setattr(substring_dedup, limit, 3)
    monkeypatch.setattr(substring_dedup, "_SYMBOLS_PER_TRANSFORM", 2000)
    rows = edge_case_corpus(seed=1)
    assert_rows_equal(
        remove_repeated_passages(table(session, rows)), _expected(rows, 50)
    )


def test_many_shards_use_shuffle_partition_count_and_produce_same_spans(
    session, monkeypatch
):
    rows = edge_case_corpus(seed=2)
    partition_counts = []
    original_stored = substring_dedup.stored
    monkeypatch.setattr(
        substring_dedup,
        "_TEXT_BYTES_PER_SHARD",
        sum(len(text) for _, text in to_id_text_pairs(rows)) // 60,
    )

    def spy_stored(spans, label):
        partition_counts.append(spans.rdd.getNumPartitions())
        return original_stored(spans, label)

    monkeypatch.setattr(substring_dedup, "stored", spy_stored)
    assert_rows_equal(
        remove_repeated_passages(table(session, rows)), _expected(rows, 50)
    )
    assert (
        partition_counts == [int(session.conf.get("spark.sql.shuffle.partitions"))] * 2
    )


def test_query_counts_spans_and_hashes_retained_bytes(session, tmp_path):
    table(session, edge_case_corpus()).write.parquet(f"{tmp_path}/documents.parquet")
    deduplicated = _expected(edge_case_corpus(), 50)
    expected = [
        (*row, len(spans), hashlib.sha256(retained).hexdigest())
        for *row, spans, retained in deduplicated
    ]
    assert_rows_equal(deduplicated_passages(session, str(tmp_path)), expected)


def test_match_requires_full_window_within_one_document(session):
    text = "".join(map(chr, range(33, 133)))[:90]
    parts = [text[:30], text[30:60], text[:60], text[11:], text[10:]]
    docs = table(
        session, [(doc_id, part, None) for doc_id, part in enumerate(parts, 1)]
    ).coalesce(1)
    removed_counts = {
        row.doc_id: row.n_removed for row in remove_repeated_passages(docs).collect()
    }
    assert removed_counts == {1: 0, 2: 0, 3: 0, 4: 0, 5: 80}


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", None)]])
def test_handles_empty_table_and_null_or_empty_text(session, rows):
    assert_rows_equal(
        remove_repeated_passages(table(session, rows)), _expected(rows, 50)
    )
