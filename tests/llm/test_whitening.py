"""Whitening against direct computation on made-up vectors, and the eigenvectors on hard matrices."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import whitening as W


def made_up_vectors(n=700, dims=9):
    rng = np.random.default_rng(3)
    scale = np.array([5, 3, 3, 2, 1, 0.5, 0.3, 0.3, 0.01])
    turn = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
    return (rng.normal(size=(n, dims)) * scale) @ turn + 20


@pytest.fixture(scope="module")
def rows(spark):
    vectors = [[float(c) for c in v] for v in made_up_vectors()]
    odd = [None, [], [1.0, None] + [0.0] * 7, [float("nan")] * 9, [float("inf")] * 9, [1.0, 2.0]]
    data = [(i, v, "clash") for i, v in enumerate([*vectors, *vectors[:5], *odd])]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, whitened string").repartition(5)
    return df.select("vec_id", W.fixed_point(F.col("embedding"), 64, 1_000_000).alias("x"))


def test_matches_direct_computation(spark, rows):
    model = W.fit_whitening(rows, components=6)
    v = made_up_vectors()
    x = np.floor(np.concatenate([v, v[:5]]) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert (model.n, model.sums) == (n, sums.tolist())
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1][:6]
    np.testing.assert_allclose(model.eigenvalues, values, rtol=1e-12)
    np.testing.assert_allclose(covariance @ model.components.T, model.components.T * values, atol=1e-8)
    found = {r["vec_id"]: r for r in W.whiten(rows, model).collect()}
    assert sorted(found) == list(range(n))
    for i in range(n):
        exact = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert found[i]["deviation"] == exact
        np.testing.assert_allclose(found[i]["whitened"], model.components @ centred[i] / np.sqrt(values), atol=1e-8)
    assert W.identity_error(rows, model) < 1e-10


def test_same_result_however_rows_are_dealt(rows):
    one, other = W.fit_whitening(rows.coalesce(1)), W.fit_whitening(rows.repartition(7))
    assert (one.components == other.components).all() and (one.eigenvalues == other.eigenvalues).all()


def test_without_variance(spark):
    for vectors in ([], [[5, 5]], [[5, 5]] * 4, [None]):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, x array<long>")
        model = W.fit_whitening(df)
        assert len(model.eigenvalues) == 0
        assert [list(r["whitened"]) for r in W.whiten(df, model).collect()] == [[] for v in vectors if v]
        assert W.identity_error(df, model) == 0


def test_large_entries_stay_exact(spark):
    vectors = [[1 << 40, 3], [-(1 << 40), 4], [17, 5]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, x array<long>")
    model = W.fit_whitening(df)
    mean = [Fraction(sum(c), 3) for c in zip(*vectors)]
    trace = sum(sum((Fraction(v[j]) - mean[j]) ** 2 for v in vectors) for j in range(2)) / 3
    assert model.total_variance == pytest.approx(float(trace), rel=1e-15)
    assert [r["deviation"] for r in W.whiten(df, model).orderBy("vec_id").collect()][:2] == [None, None]


@pytest.mark.parametrize("gap", [1.0, 1e-4, 1e-9, 1e-14, 0.0])
def test_close_eigenvalues(gap):
    """Residual and orthogonality reach double precision although single precision cannot tell the values apart."""
    rng = np.random.default_rng(1)
    d = 24
    values = np.array([10 + gap * i for i in range(6)] + [3.0] * 3 + [1 + i / 10 for i in range(d - 9)])
    q = np.linalg.qr(rng.normal(size=(d, d)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal in extended precision too
        q = q + q @ (np.eye(d) - q.T @ q) / 2
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    found, x = W.refined_eigenvectors(a)
    assert np.abs(x.T @ x - np.eye(d)).max() < 1e-16
    assert np.abs(a @ x - x * found).max() < 2e-16
    np.testing.assert_allclose(found.astype(float), np.sort(values)[::-1], rtol=1e-15)
    if gap >= 1e-9:  # each vector is determined by itself, up to its sign
        overlap = np.abs(np.einsum("ij,ij->j", x[:, :6], q[:, :6][:, ::-1]))
        assert np.abs(overlap - 1).max() < 1e-15


def test_random_symmetric_matrices():
    rng = random.Random(2)
    for d in (1, 2, 3, 17, 64):
        a = np.array([[rng.gauss(0, 1) for _ in range(d)] for _ in range(d)])
        a = a + a.T
        values, x = W.refined_eigenvectors(a)
        np.testing.assert_allclose(values.astype(float), np.linalg.eigvalsh(a)[::-1], atol=1e-12)
        assert np.abs(a @ x - x * values).max() < 1e-15
