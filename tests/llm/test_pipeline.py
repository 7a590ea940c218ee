from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from rillwork.llm import queries
from rillwork.llm.layout import stored
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql
from tests.llm.corpora import edge_case_corpus, table

_PYTHON_NODE_PATTERN = re.compile("Python|Pandas|Arrow|ExistingRDD")
_NATIVE_QUERIES = [
    queries.mixed_sources,
    queries.url_verdicts,
    queries.fingerprint_matches,
    queries.exact_duplicates,
]


@pytest.mark.parametrize(
    "name", ["without_frequent_lines", "url_verdicts", "exact_duplicates"]
)
def test_queries_match_reference_sql(session, shared_tables, name):
    data_dir = shared_tables / "sf0.01"
    statement = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(
        getattr(queries, name)(session, str(data_dir)), data_dir, statement
    )


@pytest.mark.parametrize("query", _NATIVE_QUERIES)
def test_native_query_plans_have_no_python_nodes(
    session, shared_tables, capsys, monkeypatch, query
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        writer._df.explain()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(session, str(shared_tables / "sf0.001")).explain()
    assert not _PYTHON_NODE_PATTERN.search(capsys.readouterr().out)


def _run_stages(session, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = stored(stage(session, docs, str(data_dir)), name)
        assert name == "packing" or docs.columns == input_columns
        yield docs.collect()


def test_each_stage_transforms_shared_corpus(session, shared_tables):
    data_dir = shared_tables / "sf0.01"
    filtered, exact_deduped, near_deduped, mixed, packed = _run_stages(
        session, queries.read_table(session, str(data_dir), "documents"), data_dir
    )
    labels = run_sql(data_dir, "FROM labels").to_pylist()
    accepted_ids = {row.doc_id for row in filtered}
    clean_accepted = [
        label["doc_id"] in accepted_ids
        for label in labels
        if label["quality"] and not label["toxic"]
    ]
    junk_accepted = [
        label["doc_id"] in accepted_ids for label in labels if not label["quality"]
    ]
    assert sum(clean_accepted) > 0.9 * len(clean_accepted) and sum(
        junk_accepted
    ) < 0.35 * len(junk_accepted)
    assert (
        len(exact_deduped)
        == len({re.sub(r"[ \t-\r]+", " ", row.text) for row in filtered})
        > len(near_deduped)
    )

    def count_words(rows):
        return sum(len(row.text.encode().split()) for row in rows)

    assert count_words(mixed) == pytest.approx(1.5 * count_words(near_deduped), abs=10)
    assert all(row.n_chars == len(row.text) for row in mixed)
    text_by_id = {row.doc_id: row.text for row in near_deduped}
    assert all(row.text in text_by_id[row.doc_id] for row in mixed)
    assert len({(row.example, row.piece) for row in packed}) == len(packed)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize("rows", [edge_case_corpus(), []], ids=["odd", "empty"])
def test_all_stages_handle_edge_cases_and_empty_input(session, tmp_path, rows):
    session.createDataFrame([], "doc_id LONG, quality INT, toxic INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    filtered, exact_deduped, near_deduped, mixed, packed = _run_stages(
        session, table(session, rows), tmp_path
    )
    assert len(filtered) == sum(doc_id is not None for doc_id, *_ in rows)
    assert (
        len({row.doc_id for row in exact_deduped})
        == len(exact_deduped)
        >= len(near_deduped)
    )
    assert (
        {row.doc_id for row in packed}
        == {row.doc_id for row in mixed}
        <= {row.doc_id for row in near_deduped}
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies]
)
def test_drops_duplicate_even_if_its_id_also_has_unique_text(session, stage):
    docs = table(
        session,
        [
            (1, "a", None),
            (2, "a", None),
            (2, "b", None),
            (3, "c", None),
            (3, "c", None),
        ],
    )
    assert_rows_equal(
        stage(session, docs, "").select("doc_id", "text"),
        [(1, "a"), (2, "b"), (3, "c")],
    )
