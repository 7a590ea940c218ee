from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from rillwork.llm import cuckoo
from rillwork.llm.line_dedup import LineIndex, remove_frequent_lines
from tests.comparing import assert_rows_equal
from tests.llm.corpora import to_id_text_pairs, edge_case_corpus, table


def _expected(rows, indexed_rows, min_documents, min_length=1):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in to_id_text_pairs(indexed_rows):
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in to_id_text_pairs(rows):
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_length
            or len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def _filter_may_contain(cuckoo_filter, keys):
    return cuckoo.might_contain(
        cuckoo.concat_filters(1, {0: cuckoo_filter}), np.zeros(len(keys), int), keys
    )


def test_cuckoo_filter_supports_lookup_and_delete_with_few_false_positives():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 106_000)
    cuckoo_filter = cuckoo.build_filter(keys[:6000])
    assert (
        _filter_may_contain(cuckoo_filter, keys[:6000]).all()
        and _filter_may_contain(cuckoo_filter, keys[6000:]).mean() < 0.0005
    )
    cuckoo.delete(cuckoo_filter, keys[:3000])
    assert (
        _filter_may_contain(cuckoo_filter, keys[3000:6000]).all()
        and _filter_may_contain(cuckoo_filter, keys[:3000]).mean() < 0.002
    )
    assert not cuckoo.insert(cuckoo_filter, keys[6000:20_000])


@pytest.mark.parametrize(("min_documents", "min_length"), [(10, 1), (2, 4)])
def test_removes_frequent_lines_from_all_documents(session, min_documents, min_length):
    rows = [
        *edge_case_corpus(),
        (5, "all rights reserved\nmine", "a"),
        (5, "mine\nALL RIGHTS RESERVED\nmine", "a"),
    ]
    actual_df = remove_frequent_lines(table(session, rows), min_documents, min_length)
    assert_rows_equal(actual_df, _expected(rows, rows, min_documents, min_length))


def test_incremental_inserts_and_deletes_match_full_rebuild(session, tmp_path):
    rows = edge_case_corpus()
    first_batch = rows[:90]
    second_batch = rows[60:]
    docs_df = table(session, rows)
    initial_index = LineIndex.empty(session, min_documents=3, shards=2).insert(
        table(session, first_batch)
    )
    initial_index.insert(table(session, second_batch)).save(str(tmp_path / "index"))
    full_index = LineIndex.load(session, str(tmp_path / "index"))
    assert_rows_equal(
        full_index.clean(docs_df, max_filter_bytes=100), _expected(rows, rows, 3)
    )

    added_rows = [row for row in second_batch if row not in first_batch]
    reverted_index = full_index.delete(
        table(session, [*added_rows, (123_456, None, None)])
    )
    assert_rows_equal(reverted_index.counts, initial_index.counts)
    assert_rows_equal(reverted_index.clean(docs_df), _expected(rows, first_batch, 3))
    n_tags = sum(
        np.count_nonzero(cuckoo.from_bytes(row.tags))
        for row in reverted_index.filters.collect()
    )
    assert n_tags == initial_index.counts.filter("refs >= 3").count()


def test_empty_input_returns_no_rows(session):
    assert remove_frequent_lines(table(session, [])).collect() == []
