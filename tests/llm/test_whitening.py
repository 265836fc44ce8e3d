"""Whitening against numpy's own decomposition, and its solver on hard matrices."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareway.llm.singular_values import principal_directions
from fareway.llm.whitening import ZERO, Whitening, whiten


def _hard(kind: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    a = rng.normal(size=(40, 40))
    basis = np.linalg.qr(a)[0]
    return {
        "random": a,
        "graded": a * np.logspace(0, -5, 40),
        "repeated values": np.diag([5.0] * 10 + [3.0] * 12 + [1.0] * 18) @ basis,
        "identity": np.eye(40),
        "nearly equal pairs": np.linalg.cholesky(np.diag(np.abs(np.arange(-10, 11)) + 20.0) + np.eye(21, k=1) + np.eye(21, k=-1)).T,
        "one row": a[:1],
    }[kind]


@pytest.mark.parametrize("kind", ["random", "graded", "repeated values", "identity", "nearly equal pairs", "one row"])
def test_directions_are_orthogonal_eigenvectors(kind):
    r = np.linalg.qr(_hard(kind), mode="r")
    values, directions = principal_directions(r, 40)
    true = np.linalg.svd(r, compute_uv=False) ** 2
    np.testing.assert_allclose(values, true[: len(values)], rtol=1e-12)
    assert np.abs(directions.T @ directions - np.eye(len(values))).max() < 1e-10
    assert np.abs(r.T @ r @ directions - directions * values).max() < 1e-10 * values[0]


def test_no_spread_has_no_directions():
    assert principal_directions(np.zeros((3, 3)), 3)[0].size == 0


def test_whitened_vectors_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(500, 24)) @ rng.normal(size=(24, 24)), 3)
    odd = [None, [], [float("nan")] * 24, [None] * 24, [float("inf")] + [0.0] * 23, [1.0, 2.0]]
    rows = [*enumerate([*vectors.tolist(), *odd]), (900, vectors[0].tolist()), (None, vectors[1].tolist()), (7, vectors[7].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("x", F.lit("clash")).repartition(7)
    found = whiten(table).collect()
    assert sorted((r.vec_id for r in found if r.vec_id is not None)) == sorted([*range(500), 900, 7]) and len(found) == 503

    x = np.floor(64 * vectors).astype(int) + ZERO
    x_fit = np.unique(x, axis=0)
    n, sums = len(x_fit), x_fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(x_fit.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    got = {r.vec_id: r for r in found if r.vec_id is not None}
    whitened = np.array([got[i].whitened for i in range(500)])
    np.testing.assert_allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    assert all(abs(abs((whitened[:, k] * expected[:, k]).sum()) - (expected[:, k] ** 2).sum()) < 1e-5 for k in range(16))
    assert [got[i].deviation for i in range(500)] == [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums, strict=True)) for row in x]
    assert found[0].n == n and found[0].identity_error < 1e-9
    np.testing.assert_allclose(found[0].explained, values / np.trace(np.cov(x_fit.T, bias=True)), rtol=1e-9)


def test_whitening_of_equal_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.deviation, r.whitened) for r in sorted(whiten(table).collect())] == [(1, 0, []), (2, 0, [])]
    assert whiten(table.limit(0)).collect() == [] and whiten(table.where("vec_id = 3")).collect() == []
    two = whiten(table.unionAll(spark.createDataFrame([(4, [1e300, 2.0])], table.schema))).collect()
    assert sorted(abs(w) for r in two for w in r.whitened) == pytest.approx([1, 1, 1])


def test_deviations_too_large_for_a_long_are_null():
    whitening = Whitening(10**6, np.array([10**12]), np.zeros((1, 0)), np.zeros(0), np.zeros(0))
    assert whitening.deviations(np.array([[10**6], [10**6 + 3000], [10**6 + 10**4]])) == [0, 9 * 10**18, None]
