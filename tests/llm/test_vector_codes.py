"""Codes and codebooks against plain Lloyd rounds that compare everything."""

import math
from hashlib import sha256

import numpy as np
import pytest

from hearth.llm import vector_codes


def plain(rows, parts=8, entries=16, rounds=6):
    """Codes and squared distances by id, and all numbers of the codebooks."""
    rows = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // parts
    codes, books = {i: [] for i, _ in rows}, []
    for p in range(parts):
        own = [(i, v[p * width : (p + 1) * width]) for i, v in rows]
        book = [v for _, v in own[:entries]]
        for again in range(rounds + 1):
            found = [min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book)) for _, v in own]
            if again < rounds:
                for k in range(len(book)):
                    if mine := [v for (_, v), (_, c) in zip(own, found) if c == k]:
                        book[k] = [sum(x) // len(mine) for x in zip(*mine)]
        for (i, _), x in zip(own, found):
            codes[i].append(x)
        books += [x for e in book for x in e]
    return codes, books


@pytest.mark.parametrize("n", [7, 400])
def test_equals_plain_rounds(spark, n):
    rng = np.random.default_rng(n)
    # Few different values, so that many parts have several nearest entries.
    vectors = rng.integers(-3, 4, (n, 16)) / 8 + (rng.random((n, 16)) < 0.2) * 1e-4
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(n), vectors)]
    want, books = plain(rows)
    found = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5))
    got = {r.vec_id: list(zip(r.distances, r.codes)) for r in found.codes.collect()}
    assert got == want
    assert found.fingerprint() == sha256(",".join(map(str, books)).encode()).hexdigest()


def test_entries_that_stay_are_not_compared_again():
    rng = np.random.default_rng(3)
    part, book = rng.integers(-9, 9, (500, 2)), rng.integers(-9, 9, (16, 2))
    all_moved = np.ones(16, bool)
    codes, distances = vector_codes.nearest_entries(part, book, all_moved, np.zeros(500, np.int64), np.zeros(500, np.int64))
    moved = rng.random(16) < 0.3
    book = np.where(moved[:, None], book + rng.integers(-2, 3, (16, 2)), book)
    few = vector_codes.nearest_entries(part, book, moved, codes, distances)
    everything = vector_codes.nearest_entries(part, book, all_moved, codes, distances)
    assert all(np.array_equal(a, b) for a, b in zip(few, everything))


def test_odd_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    fine = [0.5] * 8
    rows = [(1, fine, 1), (1, fine, 1), (2, [0.0] * 8, None), (3, None, 1), (4, [nan] * 8, 1), (5, [inf] * 8, 1), (6, [None] * 8, 1), (7, [1.0], None), (8, [], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    table.selectExpr("*", "'x' AS codes", "'y' AS vector").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.compressed_embeddings(spark, str(tmp_path)).drop("codebooks_sha256").collect()
    assert sorted(map(tuple, found)) == [(1, "00" * 8, 0, 0), (1, "00" * 8, 0, 0), (2, "02" * 8, 0, 0), (7, None, None, 0), (8, None, None, None)]
    assert vector_codes.compress(table.limit(0)).codes.collect() == []
    with pytest.raises(ValueError, match="too large"):
        vector_codes.compress(spark.createDataFrame([(1, [1e9] * 8)], "vec_id long, embedding array<double>"))
