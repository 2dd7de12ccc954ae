"""Whitened embeddings and the singular values behind them, against numpy."""

import numpy as np
import pytest

from peerlytics.llm.singular import bidiagonal, leading_directions, squared_values
from peerlytics.llm.whitening import whitened

NAN, INF = float("nan"), float("inf")


def matrices():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    repeated = rng.normal(size=(30, 30))
    repeated[:, 4], repeated[:, 7] = 0, repeated[:, 8]
    yield from (rng.normal(size=(30, 30)), repeated, np.eye(6), np.array([[3.0]]), np.array([[1.0, 2.0], [0.0, 3.0]]))
    yield np.diag([5.0] * 5 + [1.0] * 25) @ turn
    yield np.diag([5, 5 - 1e-9, 5 - 2e-9, 3, 3] + [1.0] * 25) @ turn
    yield np.diag(10.0 ** -np.arange(30)) @ turn


@pytest.mark.parametrize("matrix", list(matrices()))
def test_directions_are_right_singular_vectors(matrix):
    values, vectors = leading_directions(matrix, 4)
    wanted = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(values, wanted[: len(values)], rtol=1e-12, atol=0) and len(values) == min(4, len(matrix))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values).max() < 1e-12 * wanted[0]


def test_small_values_are_accurate():
    q, e = 10.0 ** -np.arange(0, 40, 2), 10.0 ** -np.arange(1, 39, 2) / 9
    exact = squared_values(q, e)
    assert np.isclose(np.prod(exact), np.prod(q), rtol=1e-12)  # the squared determinant
    diagonal, above, _ = bidiagonal(np.diag(np.sqrt(q)) + np.diag(np.sqrt(e), 1))
    assert np.allclose(squared_values(diagonal**2, above**2)[:5], exact[:5], rtol=1e-12)


def test_vectors_lacking_rank_have_fewer_directions():
    assert len(leading_directions(np.zeros((5, 5)), 4)[0]) == 0
    assert len(leading_directions(np.diag([2.0, 1.0, 0.0, 0.0]), 4)[0]) == 2


def test_whitened_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(900, 12)) * np.arange(1, 13)
    vectors[:300] = vectors[0]  # a third of all rows is one vector
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(vectors)]
    odd = [None, [None] * 12, [1.0] * 11 + [NAN], [INF] + [0.0] * 11, [-INF] * 12]
    table = spark.createDataFrame(rows + [(1000 + i, v, "odd") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, n string")
    found = whitened(table.repartition(5)).toPandas()
    assert sorted(set(found.vec_id)) == list(range(900)) and len(found) == 3600
    x = np.floor(256 * vectors).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    wanted = (x - sums / n) @ directions[:, :4] / np.sqrt(values[:4])
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-9)
    assert set(found.n) == {n} and found.identity_error.max() < 1e-10
    assert np.allclose(found.groupby("component").explained.first(), values[:4] / values.sum())
    exact = found[found.component == 1].set_index("vec_id").deviation
    assert all(int(exact[i]) == sum(int(c) ** 2 for c in n * x[i] - sums) for i in range(900))


def test_few_short_and_large_vectors(spark):
    def run(*vectors):
        rows = [(i, list(v)) for i, v in enumerate(vectors)]
        return sorted(whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect())

    assert run() == run((1.0, 2.0)) == run((1.0, 2.0), (1.0, 2.0)) == run(()) == []
    two = run((1.0,), (1.0, 4.0), (1.0, 4.0))
    assert [r.component for r in two] == [1, 1, 1] and [round(abs(r.whitened), 9) for r in two] == [1, 1, 1]
    assert int(run((1e12, 0.0), (-1e12, 0.0))[0].deviation) == (2 * 256 * 10**12) ** 2
