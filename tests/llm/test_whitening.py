"""Whitened vectors, compared with a dense eigendecomposition; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from solarlake.llm import whitening

draw = np.random.default_rng(8)
CASES = {
    "plain": draw.standard_normal((300, 24)),
    "small values": draw.standard_normal((100, 12)) * 10.0 ** -np.arange(12),
    "few rows": draw.standard_normal((3, 9)),
    "empty columns": np.hstack([np.zeros((40, 2)), draw.standard_normal((40, 4)), np.zeros((40, 1))]),
    "equal values": np.vstack([np.diag([3.0, 2, 2, 2, 1]), -np.diag([3.0, 2, 2, 2, 1])]),
    "one column": draw.standard_normal((5, 1)),
}


@pytest.mark.parametrize("name", CASES)
def test_singular_values_and_vectors(name):
    x = CASES[name] - CASES[name].mean(axis=0)
    r = np.linalg.qr(np.vstack([x, np.zeros((x.shape[1],) * 2)]), mode="r")
    want = np.linalg.svd(x, compute_uv=False) ** 2
    values, vectors = whitening.directions(r, 4)
    assert len(values) == min(4, (want > 1e-20).sum())
    np.testing.assert_allclose(values, want[: len(values)], rtol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(x.T @ (x @ vectors), vectors * values, atol=1e-12 * want[0])


def test_every_singular_value_is_accurate():
    diagonal, above = np.array([1.0, 1e-3, 5.0, 1e-8, 2.0, 1e-6]), np.array([0.5, 1e-4, 1e-9, 3.0, 1e-5])
    got = whitening.squared_singular_values(diagonal, above)
    # The product of the values is that of the diagonal, however small the smallest are.
    np.testing.assert_allclose(np.prod(got), np.prod(diagonal**2), rtol=1e-12)


@pytest.mark.parametrize("merged", [whitening.MERGED, 2])
def test_whitened_vectors_equal_a_dense_solution(spark, monkeypatch, merged):
    monkeypatch.setattr(whitening, "MERGED", merged)
    x = np.random.default_rng(3).standard_normal((400, 10)) * np.arange(1, 11)
    x = np.vstack([x, np.repeat(x[:1], 200, axis=0)])
    odd = [None, [None] + [0.0] * 9, [float("nan")] * 10, [float("inf")] * 10, [1e300] * 10]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(7)
    got = whitening.whitened(table).orderBy("vec_id", "component").toPandas()
    whole = np.floor(x * 256).astype(int)
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = (a[..., ::-1][..., :4] for a in np.linalg.eigh(covariance))
    want = (whole - sums / n) @ axes / np.sqrt(values)
    found = got.whitened.to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert got.vec_id.tolist() == np.repeat(np.arange(len(x)), 4).tolist() and (got.n == n).all()
    assert got.deviation.tolist() == np.repeat(((n * whole - sums) ** 2).sum(axis=1), 4).tolist()
    np.testing.assert_allclose(got.explained[:4], values / np.trace(covariance), rtol=1e-9)
    assert got.identity_error.max() < 1e-9


def test_tables_without_variance_have_no_directions(spark):
    fields = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])] * 3, [(1, [])]):
        assert whitening.whitened(spark.createDataFrame(rows, fields)).collect() == []


def test_short_vectors_end_in_zeros(spark):
    rows = [(1, [1.0]), (2, [1.0, 0.0]), (3, [3.0, 1.0]), (4, [])]
    got = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    by_id = {(r.vec_id, r.component): r.whitened for r in got}
    assert len(got) == 8 and all(by_id[1, k] == by_id[2, k] for k in (1, 2)) and got[0].n == 3
