"""Whitening against covariances from exact fractions."""

from fractions import Fraction
from math import floor

import numpy as np
import pytest

from tidemark.llm.whitening import LARGEST, fit, integer_vectors, squares, whiten

SCHEMA = "vec_id bigint, embedding array<double>, k string, x int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "k", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def covariance(vectors):
    x = [[floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    n, size = len(x), len(x[0])
    mean = [Fraction(sum(r[i] for r in x), n) for i in range(size)]
    off = [[r[i] - mean[i] for i in range(size)] for r in x]
    matrix = [[float(sum(r[i] * r[j] for r in off) / n) for j in range(size)] for i in range(size)]
    return matrix, [int(sum((c * n) ** 2 for c in r)) for r in off]


@pytest.mark.parametrize("spread", [0.5, 1e6])
def test_whitening_equals_exact_covariances(spark, spread):
    rng = np.random.default_rng(3)
    usable = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) * spread).tolist()
    usable += usable[:7]
    odd = [None, [], [1.0], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] * 5, [1e300] * 5]
    rows = whiten(table(spark, usable + odd), 3).collect()
    matrix, deviations = covariance(usable)
    values, vectors = np.linalg.eigh(np.array(matrix))
    assert sorted(r.vec_id for r in rows) == list(range(len(usable)))
    assert {r.vec_id: r.deviation for r in rows} == {i: d if d < 1 << 63 else None for i, d in enumerate(deviations)}
    got = np.array([r.whitened for r in sorted(rows, key=lambda r: r.vec_id)])
    assert got.shape == (len(usable), 3)
    assert np.allclose(np.cov(got.T, bias=True), np.eye(3), atol=1e-9)
    x = np.floor(64 * np.array(usable)) + 1_000_000
    for at in range(3):
        plain = (x - x.mean(axis=0)) @ vectors[:, -1 - at] / np.sqrt(values[-1 - at])
        assert min(np.abs(got[:, at] - plain).max(), np.abs(got[:, at] + plain).max()) < 1e-6
    assert np.allclose(rows[0].explained, values[::-1][:3] / np.trace(matrix), rtol=1e-12)
    assert rows[0].n == len(usable) and rows[0].identity_error < 1e-9


def test_squares_stay_exact_beyond_64_bits():
    x = np.array([[1 << 40, -(1 << 40) + 1], [3, 5]], np.int64)
    assert squares(x).tolist() == [(1 << 80) + 9, ((1 << 40) - 1) ** 2 + 25, 1 + 64]


def test_covariances_come_from_sums_of_pairs(spark):
    """Two dimensions that move together and one that moves against them."""
    rows = integer_vectors(table(spark, [[float(i), float(i), float(-i)] for i in range(10)]), "vec_id", "embedding")
    fitted = fit(rows)
    assert len(fitted.values) == 1 and np.allclose(np.abs(fitted.vectors[:, 0]), 3 ** -0.5)
    assert fitted.vectors[0, 0] * fitted.vectors[2, 0] < 0


@pytest.mark.parametrize("vectors,n", [([], 0), ([None, [float("nan")]], 0), ([[1.0, 2.0]] * 4, 4), ([[LARGEST, -LARGEST]], 1)])
def test_vectors_without_differences_have_no_component(spark, vectors, n):
    rows = whiten(table(spark, vectors)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows] == [(n, 0, [], [], None)] * n
