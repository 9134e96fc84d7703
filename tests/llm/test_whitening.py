"""Whitened vectors against the eigenvectors of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from crowdtally.llm import whitening


def check(spark, rows):
    table = spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, embedding array<float>, x double").repartition(3)
    usable = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000
              for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all()}
    fit = np.array(sorted({tuple(x) for x in usable.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    used = min(16, int((values > 1e-9 * values[0]).sum()))
    got = {}
    for r in whitening.whiten(table).collect():
        got[r.vec_id, r.component] = r
        assert (r.n, r.deviation) == (n, ((n * usable[r.vec_id] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    assert got.keys() == {(i, k) for i in usable for k in range(1, used + 1)}
    for k in range(1, used + 1):
        expected = np.array([(x - sums / n) @ axes[:, k - 1] for x in usable.values()]) / np.sqrt(values[k - 1])
        found = np.array([got[i, k].whitened for i in usable])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-7


def test_made_up_vectors(spark):
    rng = np.random.default_rng(2)
    mixed = rng.standard_normal((300, 20)) * np.geomspace(9, 0.2, 20) @ np.linalg.qr(rng.standard_normal((20, 20)))[0]
    rows = [(i, v.tolist()) for i, v in enumerate(mixed)] + [(500 + i, mixed[7].tolist()) for i in range(80)]
    rows += [(900, None), (901, []), (902, [None] + [1.0] * 19), (903, [float("nan")] * 20), (904, [float("inf")] * 20), (905, [0.0] * 20)]
    check(spark, rows)


def test_few_directions(spark):
    rng = np.random.default_rng(3)
    check(spark, [(i, [float(a), float(b), 1.0, float(a), float(b)]) for i, (a, b) in enumerate(rng.integers(-9, 9, (60, 2)))])


def test_without_variance(spark):
    table = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0
