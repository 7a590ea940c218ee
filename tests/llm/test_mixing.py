from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rillwork.llm.mixing import compute_capped_targets, mix_sources, permute_index
from tests.comparing import assert_rows_equal
from tests.llm.corpora import edge_case_corpus, table

ROWS = [row for row in edge_case_corpus() if len(row[1] or "") < 10_000]


def _words(text):
    return (text or "").encode().split()


def _expected_allocation(sizes, weights, budget_ratio, max_epochs):
    """Allocate the budget by weight, repeatedly capping sources that exceed their limit and reallocating the rest."""
    capped = {}
    while True:
        budget, uncapped = Fraction(budget_ratio) * sum(sizes) - sum(
            capped.values()
        ), set(range(len(sizes))) - set(capped)
        targets = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            over_limit := [
                source
                for source in uncapped
                if targets[source] > max_epochs * sizes[source]
            ]
        ):
            return [(targets | capped)[source] for source in range(len(sizes))]
        capped |= {
            source: Fraction(max_epochs * sizes[source]) for source in over_limit
        }


def _run_mix_sources(session):
    return mix_sources(
        table(session, ROWS),
        lambda rank: (3, 1, 2)[rank % 3],
        1.5,
        2,
        block=16,
        shard_blocks=100,
    )


@pytest.fixture(scope="module")
def mix(session):
    return _run_mix_sources(session)


def test_redistributes_excess_budget_from_capped_sources():
    assert compute_capped_targets([10, 100, 100], [3, 1, 2], 1.5, 2) == [
        20,
        pytest.approx(295 / 3),
        pytest.approx(590 / 3),
    ]
    assert compute_capped_targets([10, 30, 200], [3, 2, 1], 1.5, 2) == [20, 60, 280]
    assert compute_capped_targets([10, 0, 10], [1, 1, 0], 3, 2) == [20, 0, 0]


def test_different_keys_produce_different_permutations(session):
    sizes_df = session.range(1, 40).select(
        F.col("id").alias("n"), F.explode(F.lit([1, 2])).alias("key")
    )
    indices_df = sizes_df.withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    )
    permutations = defaultdict(list)
    for row in (
        indices_df.withColumn("to", permute_index(F.col("i"), F.col("n"), F.col("key")))
        .orderBy("i")
        .collect()
    ):
        permutations[row.n, row.key].append(row.to)
    assert all(
        sorted(permutation) == list(range(n))
        for (n, _), permutation in permutations.items()
    )
    assert permutations[39, 1] != permutations[39, 2] != list(range(39))


def test_each_source_meets_exact_target_word_count(mix):
    usage = mix.usage().collect()
    sizes = Counter()
    sampled_counts = Counter()
    expected_docs = [
        (doc_id, len(_words(text)), source)
        for doc_id, text, source in ROWS
        if doc_id is not None
    ]
    assert_rows_equal(
        [(row.doc_id, row.size, row.source) for row in usage], expected_docs
    )
    for row in usage:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = _expected_allocation(
        [sizes[source] for source in sources], ([3, 1, 2] * 3)[: len(sources)], 1.5, 2
    )
    for row in usage:
        target = targets[sources.index(row.source)]
        assert (row.source_size, row.target, sampled_counts[row.source]) == (
            sizes[row.source],
            float(target),
            round(target),
        )
        assert int(target / row.source_size) * row.size <= row.taken <= 2 * row.size


def test_blocks_are_contiguous_and_mostly_full_and_shards_are_balanced(mix):
    block_sizes, shard_sizes = Counter(), Counter()
    for span in mix.spans.orderBy("offset").collect():
        assert span.offset == block_sizes[span.shard, span.position]
        block_sizes[span.shard, span.position] += span.length
        shard_sizes[span.shard] += span.length
    assert (
        max(block_sizes.values()) == 16
        and sum(size < 16 for size in block_sizes.values()) <= 14
    )
    assert len(shard_sizes) > 10 and max(shard_sizes.values()) < 2 * min(
        shard_sizes.values()
    )


def test_mix_is_independent_of_partitioning(session, mix):
    other_session = session.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    assert_rows_equal(
        _run_mix_sources(other_session).spans.drop("item"), mix.spans.drop("item")
    )


def test_mixed_documents_contain_exactly_the_sampled_words(session, mix):
    docs_df = table(session, ROWS)
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    mixed_df = mix.documents(docs_df, place="drawn")
    actual_counts = Counter()
    expected_counts = Counter()
    assert (
        mixed_df.columns == [*docs_df.columns, "drawn"]
        and mix.documents(docs_df).columns == docs_df.columns
    )
    for row in mixed_df.collect():
        words = _words(row.text)
        assert (
            row.text in texts[row.doc_id]
            and words == _words(texts[row.doc_id])[row.drawn.start :][: len(words)]
        )
        assert (
            len(words) < len(_words(texts[row.doc_id])) or row.text == texts[row.doc_id]
        )
        actual_counts[row.doc_id] += len(words)
    for row in mix.usage().collect():
        expected_counts[row.doc_id] += row.taken
    assert actual_counts == expected_counts


def test_named_weights_and_empty_sources(session):
    rows = [(1, "a b c d", "x"), (2, "e f g h", "y"), (3, None, "z")]
    usage_df = mix_sources(
        table(session, rows), {"x": 1, "z": 5}, share=1, most_passes=1.5
    ).usage()
    assert_rows_equal(
        usage_df.select("doc_id", "target", "taken"),
        [(1, 6.0, 6), (2, 0.0, 0), (3, 0.0, 0)],
    )


def test_empty_input_returns_no_rows(session):
    assert mix_sources(table(session, []), {}).usage().collect() == []
