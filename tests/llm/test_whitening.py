"""Whitening against a dense eigenvalue solver, and its odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from wellpath.llm.whitening import leading_eigenpairs, whiten


@pytest.mark.parametrize("values", [
    np.linspace(50, 80, 64), np.linspace(60, 75, 150), np.r_[np.zeros(34), 1, 2, 3, 3, 9, 10],
    np.r_[np.linspace(1, 50, 80), np.full(20, 77.0)], np.array([4.0]), np.zeros(5)])
def test_solver_matches_a_dense_one(values):
    size, count = len(values), min(16, len(values))
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]
    dense = (turn * values) @ turn.T
    dense = (dense + dense.T) / 2
    found, vectors = leading_eigenpairs(lambda q: dense @ q, size, count)
    largest = values.max() or 1
    assert np.allclose(found, np.sort(values)[::-1][:count], rtol=0, atol=1e-12 * largest)
    assert np.abs(dense @ vectors - vectors * found).max() <= 1e-12 * largest
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12


def expected(vectors: np.ndarray, count: int):
    """The same projection from the whole covariance matrix, signs left open."""
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    return (n, [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, total)) for row in x],
            np.abs((x - total / n) @ axes[:, :count] / np.sqrt(values[:count])),
            values[:count] / values.sum())


def test_whitened_vectors_match_the_covariance_matrix(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(300, 12)) * np.linspace(0.3, 3, 12)
    vectors = np.vstack([vectors, vectors[:40], vectors[:1].repeat(60, 0)])
    rows = spark.createDataFrame([(k, v.tolist(), 0.5) for k, v in enumerate(vectors)],
                                 "vec_id bigint, embedding array<double>, x double").repartition(5)
    got = whiten(rows, components=4).orderBy("vec_id", "component").collect()
    n, deviation, whitened, explained = expected(vectors, 4)
    assert len(got) == 4 * len(vectors) and {r.n for r in got} == {n}
    assert [r.deviation for r in got[::4]] == deviation
    assert np.allclose(np.abs([r.whitened for r in got]).reshape(-1, 4), whitened, atol=1e-9)
    assert np.allclose([r.explained for r in got[:4]], explained)
    assert max(r.identity_error for r in got) < 1e-10


def test_odd_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0]), (2, None), (3, [None, 1.0]),
            (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0])]
    got = whiten(spark.createDataFrame(rows, schema)).collect()
    # Three vectors stay, [3.0] as [3.0, 0.0]; two points differ along one direction only.
    assert sorted((r.vec_id or 0, r.component, r.n, r.whitened is None) for r in got) == [
        (0, 1, 2, False), (0, 2, 2, True), (1, 1, 2, False), (1, 1, 2, False), (1, 2, 2, True),
        (1, 2, 2, True)]
    assert {round(abs(r.whitened), 9) for r in got if r.component == 1} == {1.0}
    same = whiten(spark.createDataFrame(rows[:2], schema)).collect()
    assert {(r.deviation, r.whitened, r.explained) for r in same} == {(0, None, 0.0)}
    assert whiten(spark.createDataFrame(rows[3:], schema)).isEmpty()
    assert whiten(spark.createDataFrame([], schema)).isEmpty()
