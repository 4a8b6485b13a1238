"""Nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stylescout.llm import neighbours


def nearest(ids, vectors, k):
    """For each id, the ``k`` others by falling inner product and rising id."""
    found = {}
    for i, v in zip(ids, vectors):
        products = (vectors * v).sum(axis=1)
        order = [j for j in np.lexsort((ids, -products)) if ids[j] != i][:k]
        found[i] = [(ids[j], products[j]) for j in order]
    return found


def search(df, k):
    found = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 5 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_small_tables_are_searched_exactly(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 10)
    # Few distinct values, so that equal vectors and equal products are common.
    vectors = np.random.default_rng(1).integers(-2, 3, size=(150, 3)).astype(float)
    vectors[:40] = [1.0, 2.0, -1.0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1005, []), (1010, [0.0, 0.0, 0.0]), (1015, [1.0, None, 1.0]), (1020, [1.0, float("nan"), 1.0]), (1025, [float("inf"), 1.0, 1.0]), (None, [9.0, 9.0, 9.0])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    at = np.flatnonzero(vectors.any(axis=1))
    assert search(df, 7) == {i: n for i, n in nearest(at, vectors[at], 7).items() if i % 5 == 0}
    assert search(df.filter("vec_id < 3 or vec_id > 900"), 7).keys() == {0}
    assert search(df.limit(0), 7) == {}


def test_recall_of_the_codes(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 48)) + 2 * rng.normal(size=(12, 48))[rng.integers(0, 12, 3000)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    wanted, found = nearest(np.arange(3000), vectors, 10), search(df, 10)
    assert len(found) == 600
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) / 10 for q in found]) >= 0.95


def test_estimates_are_as_good_as_they_say():
    rng = np.random.default_rng(3)
    vectors, turn = rng.normal(size=(2000, 64)) * rng.uniform(0.5, 5, size=(2000, 1)), neighbours.rotation(64)
    assert turn @ turn.T == pytest.approx(np.eye(64), abs=1e-12)
    codes = neighbours.Codes(vectors, turn)
    for query in rng.normal(size=(20, 64)):
        estimate, error = codes.estimates(turn @ query)
        off = (estimate - vectors @ query) / error
        assert abs(off.mean()) < 0.2 and 0.5 < off.std() < 1.3
