import numpy as np
import pytest

from holdnet.llm.queries import whitened_embeddings
from holdnet.llm.whitening import eigenvectors, identity_error, whiten

ROWS = "vec_id bigint, embedding array<float>, row string, point int, whitened int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1, None) for i, v in enumerate(vectors)], ROWS)


def matrix(values, seed=0):
    """A symmetric matrix with the given eigenvalues."""
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal to extended precision
        q = q @ (3 * np.eye(len(q), dtype=np.longdouble) - q.T @ q) / 2
    return q @ np.diag(np.array(values, np.longdouble)) @ q.T, q


@pytest.mark.parametrize("values", [
    np.linspace(5, 1, 40),
    [9, 3 + 1e-9, 3, 3 - 1e-9, 1, 1e-3],  # closer than single precision can tell
    [4, 2 + 2e-13, 2 + 1e-13, 2, 0.5],
])
def test_eigenvectors_are_right_to_double_precision(values):
    a, q = matrix(values)
    found, vectors = eigenvectors(a)
    assert np.abs(found - np.array(values)).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-16
    gap = np.min(-np.diff(values))
    # Extended precision has 19 digits, and a gap costs as many as it is small.
    assert np.abs(np.abs(vectors) - np.abs(q)).max() < max(1e-16, 1e-18 / gap)


def test_equal_eigenvalues_and_zero():
    for values in ([2, 2, 2, 1, 1], [1, 0, 0], [0, 0]):
        a, _ = matrix(values)
        found, vectors = eigenvectors(a)
        assert np.abs(found - np.array(values)).max() < 1e-17 and np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-17
        assert np.abs(a @ vectors - vectors * found).max() < 1e-17


def test_corpus_against_numpy(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    x = np.floor(1024 * np.array([r.embedding for r in rows], dtype=float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    deviation = dict(zip([r.vec_id for r in rows], ((n * x - sums) ** 2).sum(axis=1).tolist()))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:8]
    expected = (x - x.mean(axis=0)) @ vectors[:, order] / np.sqrt(values[order])
    found = whitened_embeddings(spark, sf0001).collect()
    assert len(found) == 8 * n and {r.n for r in found} == {n}
    assert all(r.deviation == deviation[r.vec_id] for r in found)
    got = {(r.vec_id, r.component): r.whitened for r in found}
    got = np.array([[got[r.vec_id, c] for c in range(1, 9)] for r in rows])
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9
    assert np.abs(got.T @ got / n - np.eye(8)).max() < 1e-12
    share = values[order] / values.sum()
    assert all(abs(r.explained / share[r.component - 1] - 1) < 1e-12 and r.identity_error < 1e-10 for r in found)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [[1.0, 2.0], [3.0, 1.0], [3.0, 1.0], [0.0], [5.0, -2.0]]
    rows = frame(spark, [None, [None, 1.0], [nan, 1.0], [inf, 0.0], *good])
    found, fitted = whiten(rows)
    result = found.collect()
    assert sorted(r.row.vec_id for r in result) == [4, 5, 6, 7, 8] and fitted.n == 5
    assert {r.row.point for r in result} == {1} and identity_error(found, 2) < 1e-12
    assert len({tuple(r.whitened) for r in result if r.row.vec_id in (5, 6)}) == 1
    x = np.array([v if len(v) == 2 else [0.0, 0.0] for v in good]) * 1024
    away = ((x - x.mean(axis=0)) ** 2).sum(axis=1)
    assert [int(r.deviation) for r in sorted(result, key=lambda r: r.row.vec_id)] == [round(25 * a) for a in away]


def test_few_vectors(spark):
    assert whiten(frame(spark, [[1.0]]).limit(0))[1] is None
    assert whiten(frame(spark, [None, []]))[0].count() == 0
    found, fitted = whiten(frame(spark, [[1.0, 2.0]] * 3))
    assert [r.whitened for r in found.collect()] == [[]] * 3 and identity_error(found, 0) is None
    found, fitted = whiten(frame(spark, [[1.0, 2.0], [2.0, 4.0]]))
    assert sorted(round(r.whitened[0], 12) for r in found.collect()) == [-1, 1] and fitted.axes.shape == (2, 1)
