"""Whitening against exact sums and double-precision eigenvectors of the whole table."""

from __future__ import annotations

import numpy as np
import pytest

from fundlens.llm import whitening


def near_equal_variances(n: int, seed: int) -> np.ndarray:
    """Made-up symmetric matrix with eigenvalues that single precision cannot tell apart."""
    rng = np.random.default_rng(seed)
    turn = np.linalg.qr(rng.normal(size=(n, n)))[0]
    values = np.concatenate(([5, 5 + 1e-9, 5 + 3e-9, 2, 2 + 1e-8], rng.uniform(0, 1, n - 5)))
    a = turn @ np.diag(values) @ turn.T
    return (a + a.T) / 2


@pytest.mark.parametrize("seed", range(4))
def test_eigenvectors_of_clustered_values(seed):
    a = near_equal_variances(40, seed)
    values, x = whitening.eigenvectors(a)
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-14
    assert np.abs(a @ x - x * values).max() < 1e-13
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-13)


def test_equal_values_and_zero_matrix():
    values, x = whitening.eigenvectors(np.eye(6) * 3)
    assert np.allclose(values, 3) and np.allclose(x.T @ x, np.eye(6))
    assert not whitening.eigenvectors(np.zeros((3, 3)))[0].any()


def test_equals_exact_whitening(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 3
    vectors[100:270] = vectors[100]  # one vector that a third of the rows repeat
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6), (904, []), (905, [1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + [(None, rows[7][1])]], "vec_id long, embedding array<double>, n string")
    model = whitening.fit(table, 4)
    got = {r["vec_id"]: r for r in whitening.whiten(table, model).collect()}
    assert set(got) == {*range(500), None}

    x = [[int(np.floor(1024 * c)) + 100_000 for c in v] for _, v in rows] + [[int(np.floor(1024 * c)) + 100_000 for c in rows[7][1]]]
    n, sums = len(x), [sum(column) for column in zip(*x, strict=True)]
    assert model.n == n and model.sums.tolist() == sums
    for i in (0, 1, 100, 499):
        assert got[i]["deviation"] == sum((n * c - s) ** 2 for c, s in zip(x[i], sums, strict=True))
    values, turn = np.linalg.eigh(np.cov(np.array(x, float).T, bias=True))
    want = (np.array(x) - np.array(sums) / n) @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    have = np.array([got[i]["whitened"] for i in range(500)])
    assert np.allclose(np.abs(have), np.abs(want[:500]), atol=1e-9)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert whitening.identity_error(table, model) < 1e-10


def test_deviation_beyond_64_bits():
    model = whitening.Whitening(10**12, np.array([10**17 + 1, 10**17]), np.eye(2), np.ones(2), np.ones(2))
    assert model.deviations(np.array([[100_500, 99_000]])) == [(500 * 10**12 - 1) ** 2 + (1000 * 10**12) ** 2]


def test_without_variance(spark):
    kind = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        table = spark.createDataFrame(rows, kind)
        model = whitening.fit(table)
        assert not len(model.variances)
        assert all(r["whitened"] == [] for r in whitening.whiten(table, model).collect())
        assert whitening.identity_error(table, model) == 0
