"""Whitened vectors compared with numpy on small tables."""

import math

import numpy as np
import pytest

from fieldlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, position string, x int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "p", 1) for i, v in enumerate(vectors)], SCHEMA)


def test_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 2)
    random = np.random.default_rng(1)
    vectors = (random.normal(size=(300, 12)) @ random.normal(size=(12, 12)) / 8).astype(np.float32)
    vectors[100:180] = vectors[0]
    bad = [None, [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11]
    found = whitening.whiten(table(spark, vectors.tolist() + bad)).collect()
    assert sorted(r.vec_id for r in found) == list(range(300))

    x = np.floor(vectors.astype(float) * 1024).astype(np.int64) + 100_000
    deviation = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ directions[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    got = np.zeros((300, 8))
    for row in found:
        assert row.n == 300 and row.deviation == int(deviation[row.vec_id]) and row.identity_error < 1e-9
        assert row.explained == pytest.approx(variances[::-1][:8] / variances.sum())
        got[row.vec_id] = row.whitened
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-8


def test_without_variance(spark):
    rows = whitening.whiten(table(spark, [[0.5, 1.0]] * 3)).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in rows] == [(0, [None] * 2, [None] * 2, 0.0)] * 3
    rows = whitening.whiten(table(spark, [[0.0, 1.0], [0.5], [1.0, 0.0]])).collect()
    assert len(rows) == 3 and all(len(r.whitened) == 2 for r in rows)
    line = whitening.whiten(table(spark, [[0.0, 1.0], [0.5, 1.0], [1.0, 1.0]])).collect()
    assert sorted(abs(r.whitened[0]) for r in line) == pytest.approx([0, math.sqrt(1.5), math.sqrt(1.5)])
    assert {r.whitened[1] for r in line} == {None}


def test_nothing_to_whiten(spark):
    assert whitening.whiten(table(spark, [])).collect() == []
    assert whitening.whiten(table(spark, [None])).collect() == []
    assert [r.whitened for r in whitening.whiten(table(spark, [[]])).collect()] == [[]]
