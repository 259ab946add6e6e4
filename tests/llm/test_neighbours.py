"""Recall and exact products against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm import neighbours


def brute(ids, vectors, query, k):
    scores = (vectors * vectors[query]).sum(axis=1)
    rows = sorted((-s, i) for s, i in zip(scores.tolist(), ids) if i != ids[query])
    return [(i, -s) for s, i in rows[:k]]


def test_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 900)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]
    ids = rng.permutation(3000).tolist()
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q, i in enumerate(ids):
        if i % 20 == 0:
            want = brute(ids, vectors, q, 20)
            assert len(found[i]) == 20
            hits += len({x for x, _ in want} & {x for x, _ in found[i]})
    assert hits >= 0.95 * 20 * len(found) and len(found) == 150


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (20, [0.0, 0.0]), (40, None), (1, [2.0, 1.0]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [None, 1.0]), (5, [1.0]), (6, [2.0, 5.0]), (7, []), (60, [0.0, -1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2.0), (0, 2, 6, 2.0), (0, 3, 60, 0.0), (60, 1, 0, 0.0), (60, 2, 1, -1.0), (60, 3, 6, -5.0)]
    assert neighbours.nearest(table.limit(0), F.lit(True)).collect() == []


def test_chi_square_bound():
    assert neighbours.chi_square_bound(0.95) == pytest.approx(15.507, abs=0.001)
