"""Whitening against numpy's own eigenvalues and exact whole-number sums. All vectors are made up for the test."""

import math

import numpy as np
import pytest

from tableflow.llm.whitening import eigenvectors, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, x string"


@pytest.mark.parametrize("values", [[3, 2, 1], [1, 1, 1, 1], [5, 5, 2, 2, 2, 0, 0], [1e6, 1, 1e-6, 0], [-2, -1, 0, 1, 2], list(range(60)), [7]])
def test_eigenvectors(values):
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    for basis in (np.eye(len(values)), q):
        matrix = basis @ np.diag(values).astype(float) @ basis.T
        found = eigenvectors((matrix + matrix.T) / 2)
        inner, scale = found.T @ matrix @ found, max(map(abs, values))
        assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-13)
        assert np.abs(inner - np.diag(np.diag(inner))).max() <= 1e-13 * scale
        assert np.allclose(np.sort(np.diag(inner)), np.sort(values), atol=1e-13 * scale)


def test_equals_plain_computation(spark):
    random = np.random.default_rng(4)
    points = (random.standard_normal((600, 20)) @ random.standard_normal((20, 20))).astype(np.float32)
    rows = [(i, p.tolist(), "a") for i, p in enumerate(points)] + [(i + 600, points[i].tolist(), "b") for i in range(200)] + [(None, points[0].tolist(), None)]
    rows += [(900, None, ""), (901, [], ""), (902, [math.nan] * 20, ""), (903, [math.inf] + [0.0] * 19, ""), (904, [None] + [0.0] * 19, "")]
    found = whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    usable = [r for r in rows if r[1] and all(v is not None and math.isfinite(v) for v in r[1])]
    assert sorted({(r.vec_id is not None, r.vec_id) for r in found}, key=repr) == sorted({(r[0] is not None, r[0]) for r in usable}, key=repr)
    assert len(found) == 16 * len(usable)

    x = np.floor(64 * np.array([r[1] for r in usable], dtype=np.float32).astype(float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    place = {r[0]: i for i, r in enumerate(usable)}
    expected = (x - sums / n) @ vectors[:, :16] / np.sqrt(values[:16])
    got = np.zeros_like(expected)
    for r in found:
        i = place[r.vec_id]
        got[i, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, sum(int(n * v - s) ** 2 for v, s in zip(x[i], sums)))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got, expected * signs, atol=1e-7)


def test_small_tables(spark):
    assert whitened_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).count() == 0  # no variance
    line = whitened_vectors(spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0], "") for i in range(4)], SCHEMA))
    assert sorted((r.vec_id, r.component) for r in line.collect()) == [(i, 1) for i in range(4)]
    with pytest.raises(ValueError, match="between 1 and 2 entries"):
        whitened_vectors(spark.createDataFrame([(1, [1.0], ""), (2, [1.0, 2.0], "")], SCHEMA))
