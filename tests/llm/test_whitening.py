from __future__ import annotations

import math

import numpy as np
import pytest

from rillwork.llm.queries import whitened_embeddings
from rillwork.llm.whitening import fit_whitening, leading_eigenpairs
from tests.comparing import collect_rows, run_sql
from tests.llm.corpora import table

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"

SPECTRA = {
    "flat": np.linspace(1.1, 1, 300),
    "steep": 0.3 ** np.arange(100),
    "one giant": np.append(1e7, np.linspace(2, 1, 199)),
    "ties": np.repeat([5.0, 3.0, 1.0], [4, 60, 36]),
    "tight cluster": np.append(np.linspace(1 + 1e-6, 1, 80), np.linspace(0.5, 0, 120)),
    "low rank": np.append([3.0, 2.0, 1.0], np.zeros(97)),
}


def _rows(matrix):
    return list(enumerate(np.asarray(matrix, float).tolist()))


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_on_difficult_spectra(name):
    spectrum = SPECTRA[name]
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    )[0]
    matrix = rotation * spectrum @ rotation.T
    eigenvalues, eigenvectors, _ = leading_eigenpairs(
        matrix.__matmul__, len(spectrum), 8, 1e-13
    )
    assert np.abs(eigenvalues - spectrum[:8]).max() < 1e-12 * spectrum[0]
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-12 * spectrum[0]
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(8)).max() < 1e-12


def test_filter_converges_on_flat_spectrum_in_few_passes_with_narrow_blocks():
    spectrum, block_widths = SPECTRA["flat"], []

    def matmul(block):
        block_widths.append(block.shape[1])
        return spectrum[:, None] * block

    leading_eigenpairs(matmul, len(spectrum), 8, 1e-13)
    unfiltered_passes = math.log(1e-11) / math.log(spectrum[32] / spectrum[7])
    assert max(block_widths) <= 33 and len(block_widths) < unfiltered_passes / 30


def test_query_matches_dense_eigendecomposition(session, shared_tables, tmp_path):
    rows = collect_rows(
        run_sql(
            shared_tables / "sf0.001",
            "SELECT vec_id, embedding FROM embeddings ORDER BY 1",
        )
    )
    rows += [(10**6 + n, rows[0][1]) for n in range(len(rows) // 2)]
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([entry] + rows[1][1][1:] for entry in (None, math.nan, math.inf, -math.inf)),
    ]
    table(
        session, rows + [(-1, vector) for vector in invalid_vectors], VECTORS_SCHEMA
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = (
        whitened_embeddings(session, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )

    def column(name):
        return actual[name].to_numpy().reshape(len(rows), 8)

    x = np.floor(1024 * np.array([vector for _, vector in rows])).astype(int) + 100_000
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[:, :-9:-1]
    assert column("vec_id")[:, 0].tolist() == [vec_id for vec_id, _ in rows]
    assert (column("component") == np.arange(1, 9)).all() and (
        column("n") == len(rows)
    ).all()
    assert (
        column("deviation").T == np.square(len(x) * x - x.sum(axis=0)).sum(axis=1)
    ).all()
    assert (
        np.abs(
            column("whitened") - expected * np.sign(expected[0] * column("whitened")[0])
        ).max()
        < 1e-8
    )
    assert column("explained")[0] == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-10
    )
    assert 0 <= column("identity_error").min() == column("identity_error").max() < 1e-10


def test_large_mean_offset_does_not_lose_precision(session):
    vectors = np.random.default_rng(2).integers(-50, 50, (300, 5)) * [1, 2, 3, 4, 5]
    model = fit_whitening(
        table(session, _rows(vectors + 10**12), VECTORS_SCHEMA), components=3
    )
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:-4:-1], rel=1e-9
    )


@pytest.mark.parametrize(
    ("matrix", "rank"),
    [
        ([], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[1, 2, 3], [2, 4, 6], [5, 10, 15]], 1),
        (np.eye(3, 50), 2),
    ],
)
def test_drops_zero_variance_components(session, matrix, rank):
    df = table(session, _rows(matrix), VECTORS_SCHEMA)
    model = fit_whitening(df)
    assert [len(row.whitened) for row in model.apply(df).collect()] == [rank] * len(
        matrix
    )
    assert len(model.variances) == rank and model.identity_error(df) < 1e-10


def test_query_returns_no_rows_for_empty_table(session, tmp_path):
    table(session, [], VECTORS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(session, str(tmp_path)).collect() == []
