"""Whitening against the definition, computed with numpy on small made-up vectors."""

from fractions import Fraction

import numpy as np

from tracklake.llm import whitening


def table(spark, vectors, names=None):
    rows = [(i if names is None else names[i], v, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, component string")


def test_matches_the_definition(spark):
    rng = np.random.default_rng(1)
    spread = np.array([3000, 200, 40, 9, 2])
    x = (rng.normal(size=(400, 5)) * spread).astype(int) + 1_000_000
    x[:, 3] += x[:, 0]
    given = [*x.tolist(), x[0].tolist(), x[0].tolist()]
    odd = [None, [1, None, 2, 3, 4], [1, 2]]
    got = whitening.whiten(table(spark, given + odd), most=4).toPandas()
    assert len(got) == len(given) * 4 and set(got.vec_id) == set(range(len(given)))

    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    # Exact arithmetic until the covariance is complete.
    centred = [[Fraction(int(n * a - s), n) for a, s in zip(row, total)] for row in fit]
    exact = np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(5)] for i in range(5)])
    values, vectors = np.linalg.eigh(exact)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = ((n * np.array(given) - total) / n) @ vectors / np.sqrt(values)
    for k in range(4):
        column = got[got.component == k + 1].sort_values("vec_id")
        sign = np.sign(want[0, k] * column.whitened.iloc[0])
        assert np.allclose(column.whitened * sign, want[:, k], atol=1e-8)
        assert np.allclose(column.explained, values[k] / values.sum(), rtol=1e-9)
        assert (column.n == n).all() and (column.identity_error < 1e-9).all()
        assert column.deviation.tolist() == [sum(int(n * a - s) ** 2 for a, s in zip(row, total)) for row in given]


def test_small_variances_next_to_large_ones():
    rng = np.random.default_rng(2)
    scale = 10.0 ** -np.arange(0, 12, 1.0)
    mixed = np.linalg.qr(rng.normal(size=(12, 12)))[0] * 0.1 + np.eye(12)
    covariance = scale[:, None] * (mixed @ mixed.T) * scale
    values, vectors = whitening.principal_components(covariance, 12)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
    # The determinant shows whether the smallest values are right as well.
    assert np.isclose(np.log(values).sum(), np.linalg.slogdet(mixed @ mixed.T)[1] + 2 * np.log(scale).sum(), rtol=1e-10)


def test_without_variance_there_are_no_components(spark):
    assert whitening.whiten(table(spark, [[1, 2], [1, 2]])).count() == 0
    assert whitening.whiten(table(spark, [None, []])).count() == 0
    assert whitening.whiten(table(spark, [[1, 2]]).where("false")).count() == 0
    # The second dimension follows from the first, the third never changes.
    one = whitening.whiten(table(spark, [[i, 2 * i, 7] for i in range(9)])).toPandas()
    assert set(one.component) == {1} and np.allclose(one.explained, 1)


def test_finite_vectors(spark):
    rows = [(0, [1.0]), (1, [float("nan")]), (2, [float("inf")]), (3, [None]), (4, None), (5, [])]
    found = spark.createDataFrame(rows, "vec_id long, v array<float>").where(whitening.is_finite("v"))
    assert {r.vec_id for r in found.collect()} == {0, 5}
