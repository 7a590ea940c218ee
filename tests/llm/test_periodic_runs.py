from __future__ import annotations

import os
import random
from itertools import combinations, groupby, product

import numpy as np
import pytest

from rillwork.llm.periodic_runs import find_periodic_runs, summarize_runs
from rillwork.llm.suffix_tree import SuffixForest
from tests.comparing import assert_rows_equal
from tests.llm.corpora import to_id_text_pairs, edge_case_corpus, table


def brute_force_periodic_runs(
    words: list[bytes], min_length: int
) -> list[tuple[int, int, int]]:
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        matches = word_ids[period:] == word_ids[:-period]
        for is_match, group in groupby(
            matches.tolist() if matches.sum() >= period else []
        ):
            size = len(list(group))
            if is_match and size + period >= max(min_length, 2 * period):
                min_periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def _expected(rows, min_length):
    for doc_id, text in to_id_text_pairs(rows):
        words = text.encode().split()
        runs = brute_force_periodic_runs(words, min_length)
        run_structs = [dict(zip(("start", "length", "period"), run)) for run in runs]
        yield doc_id, len(words), run_structs, collapsed(words, runs).decode()


def test_suffix_forest_computes_ranks_and_longest_common_extensions():
    rng = random.Random(0)
    texts = [
        [*rng.choices(range(1, rng.randint(2, 5)), k=rng.randint(0, 40)), 0]
        for _ in range(80)
    ]
    forest = SuffixForest(np.concatenate(texts))
    offset = 0
    for text in texts:
        positions = range(len(text))
        assert np.argsort(forest.ranks[offset : offset + len(text)]).tolist() == sorted(
            positions, key=lambda i: text[i:]
        )
        pairs = np.array(list(combinations(positions, 2)), int).reshape(-1, 2)
        expected = [len(os.path.commonprefix([text[i:], text[j:]])) for i, j in pairs]
        assert forest.common_extension(*(offset + pairs.T)).tolist() == expected
        offset += len(text)


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_matches_brute_force_on_short_and_repetitive_texts(session, min_length):
    rng, fibonacci = random.Random(1), ["a", "ab"]
    for _ in range(12):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        text for size in range(11) for text in product("ab", repeat=size)
    ] + fibonacci
    for _ in range(300):
        repeats = [
            rng.choices("abc", k=rng.randint(1, 9)) * rng.randint(1, 5)
            for _ in range(rng.randint(1, 4))
        ]
        texts.append((sum(repeats, []) * rng.randint(1, 3))[rng.randint(0, 3) :])
    rows = [(doc_id, " ".join(text), None) for doc_id, text in enumerate(texts)]
    assert_rows_equal(
        find_periodic_runs(table(session, rows), min_length),
        _expected(rows, min_length),
    )


def test_matches_brute_force_on_edge_cases(session):
    rows = edge_case_corpus()
    assert_rows_equal(find_periodic_runs(table(session, rows)), _expected(rows, 12))


def test_finds_very_long_runs_without_splitting(session):
    passage = " ".join(f"w{n}" for n in range(50_000))
    rows = [(1, "ha " * 200_000, None), (2, f"start {passage} {passage} w0 end", None)]
    actual_df = find_periodic_runs(table(session, rows)).selectExpr(
        "doc_id", "inline(runs)", "collapsed"
    )
    assert_rows_equal(
        actual_df,
        [(1, 0, 200_000, 1, "ha"), (2, 1, 100_001, 50_000, f"start {passage} end")],
    )


def test_summary_reports_earliest_longest_run(session):
    rows = [
        (1, "x " * 12 + "a b c " * 4 + "a " + "d e " * 6 + "d", None),
        (2, None, None),
    ]
    summary_df = summarize_runs(find_periodic_runs(table(session, rows))).drop(
        "runs_sha256", "collapsed_sha256"
    )
    assert_rows_equal(
        summary_df, [(1, 3, 12, 13, 3, 4333), (2, 0, None, None, None, None)]
    )


def test_empty_input_returns_no_rows(session):
    assert summarize_runs(find_periodic_runs(table(session, []))).collect() == []
