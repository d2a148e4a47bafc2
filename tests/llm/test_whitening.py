"""Whitening against NumPy's eigenvectors of the full covariance matrix."""

from fractions import Fraction

import numpy as np
import pytest

from inkmeans.llm import whitening

OFFSET = 1_000_000


def table(spark, rows):
    return spark.createDataFrame([(i, [int(v) for v in row]) for i, row in enumerate(rows)],
                                 "vec_id long, vector array<long>").repartition(5)


@pytest.mark.parametrize(("dim", "count"), [(300, 12), (64, 32), (5, 32), (1, 1)])
def test_pairs_of_a_matrix(dim, count):
    draw = np.random.default_rng(dim)
    turn = np.linalg.qr(draw.standard_normal((dim, dim)))[0]
    values = np.sort(np.append(draw.uniform(1, 2, dim - dim // 4), draw.uniform(2, 90, dim // 4)))[::-1]
    values[1: 3] = values[0]  # a repeated eigenvalue
    values = np.sort(values)[::-1]
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_pairs(lambda x: matrix @ x, dim, count, 1e-12)
    count = min(dim, count)
    assert np.allclose(found, values[:count], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 2e-12
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-13)


def test_whitened_vectors(spark):
    # Invented rows far from zero, so that centring too late would cost most digits.
    draw = np.random.default_rng(3)
    x = np.floor(draw.standard_normal((700, 20)) @ draw.standard_normal((20, 20)) * 60).astype(np.int64) + OFFSET
    rows, fitted = whitening.whiten_table(table(spark, x), components=8)
    c = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(c.T @ c / len(x))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    expected = c @ vectors / np.sqrt(values)
    found = {r.vec_id: r for r in rows.collect()}
    got = np.array([found[i].whitened for i in range(len(x))])
    got *= np.sign((got * expected).sum(axis=0))
    assert np.allclose(got, expected, atol=1e-9) and np.allclose(fitted.values, values, rtol=1e-12)
    assert np.isclose(fitted.total, c.var(axis=0).sum(), rtol=1e-12)
    assert fitted.identity_error < 1e-11 and np.abs(np.cov(got.T, bias=True) - np.eye(8)).max() < 1e-11
    sums = x.sum(axis=0)
    assert all(found[i].deviation == sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(x[i], sums, strict=True))
               for i in range(0, 700, 50))


def test_odd_rows(spark):
    rows = [(1, [1, 2, 3], "a"), (1, [1, 2, 3], "a"), (2, None, "b"), (3, [], "c"), (4, [4, None, 1], "d"),
            (None, [5, 1, 0], None), (6, [1, 2], "e"), (7, [7, 2, 3], "f")]
    odd = spark.createDataFrame(rows, "vec_id long, vector array<long>, value string")
    found, fitted = whitening.whiten_table(odd)
    assert found.columns == ["vec_id", "vector", "value", "whitened", "deviation"]
    assert sorted(r.vec_id or 0 for r in found.collect()) == [0, 1, 1, 7] and fitted.n == 4
    assert len(fitted.values) == 2  # four rows, two of them equal
    total = sum(np.var([float(r[1][i]) for r in rows if r[0] in (1, None, 7)]) for i in range(3))
    assert np.isclose(fitted.total, total) and Fraction(fitted.n) == 4


@pytest.mark.parametrize("rows", [[], [[5, 6]], [[5, 6]] * 9])
def test_without_variance(spark, rows):
    found, fitted = whitening.whiten_table(table(spark, rows))
    assert [r.whitened for r in found.collect()] == [[]] * len(rows) and fitted.total == 0


def test_deviation_that_needs_more_than_63_bits(spark):
    found, _ = whitening.whiten_table(table(spark, [[0], [4 * 10**9], [10]]))
    assert [r.deviation is None for r in found.orderBy("vec_id").collect()] == [True, True, True]
    found, _ = whitening.whiten_table(table(spark, [[0], [10**9]]))
    assert {r.deviation for r in found.collect()} == {10**18}
