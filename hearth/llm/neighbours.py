"""Nearest vectors by inner product, through a low-dimensional random projection and kd-trees.

The largest inner product becomes the smallest distance when every vector gets one more coordinate
that lifts it to the length of the longest.  Vectors are projected on eight random normal
directions, which are stable: a projected distance is distributed as the true one times a chi-square
variable's root.  A block of vectors has a kd-tree over the projections.  A query verifies true
products leaf by leaf, nearest first, and stops when the chi-square test says that a better neighbour
would have been projected nearer with probability CONFIDENCE.

Queries are held against all vectors in blocks of both, so no task grows with the table.
"""

from __future__ import annotations

from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearth.sources.tables import materialize

DIRECTIONS = 8
CONFIDENCE = 0.98
LEAF = 256
#: Vectors and queries of a block on average.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 2_048


def chi_square_bound(confidence: float) -> float:
    """The value that a chi-square variable of DIRECTIONS (even) degrees stays under with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x, term, total = (low + high) / 2, 1.0, 1.0
        for i in range(1, DIRECTIONS // 2):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if 1 - exp(-x / 2) * total < confidence else (low, x)
    return high


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest side."""
    leaves, stack = [], [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
        stack += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def _search(k: int, longest: float):
    bound = chi_square_bound(CONFIDENCE)

    def run(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        asks = table["asks"].to_numpy(zero_copy_only=False)
        vectors = np.array(table["vector"].to_pylist(), np.float64).reshape(len(ids), -1)
        queries, query_ids = vectors[asks], ids[asks]
        order = np.argsort(ids[~asks], kind="stable")
        # Equal vectors are searched as one, so that their products are equal to the last bit.
        data, same = np.unique(vectors[~asks][order], axis=0, return_inverse=True)
        owners = np.split(ids[~asks][order][np.argsort(same.ravel(), kind="stable")], np.cumsum(np.bincount(same.ravel()))[:-1])
        if not len(data) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        directions = np.random.default_rng(data.shape[1]).standard_normal((data.shape[1] + 1, DIRECTIONS))
        lifted = np.column_stack((data, np.sqrt(np.maximum(0, longest - (data**2).sum(axis=1)))))
        points, asked = lifted @ directions, queries @ directions[:-1]
        leaves = _leaves(points)
        low, high = (np.array([f(points[x], axis=0) for x in leaves]) for f in (np.min, np.max))
        gap = np.stack([(np.maximum(0, np.maximum(a - asked, asked - b)) ** 2).sum(axis=1) for a, b in zip(low, high)], axis=1)
        turn = np.argsort(gap, axis=1)
        # One more than asked for, as a query may find itself.
        want = min(k + 1, len(data))
        best, place = np.full((len(queries), want), -np.inf), np.zeros((len(queries), want), np.int64)
        length, active = (queries**2).sum(axis=1), np.arange(len(queries))
        for step in range(len(leaves)):
            leaf = turn[active, step]
            reach = bound * np.maximum(0, length[active] + longest - 2 * best[active, 0])
            keep = gap[active, leaf] <= reach
            active, leaf = active[keep], leaf[keep]
            if not len(active):
                break
            for x in np.unique(leaf):
                who = active[leaf == x]
                scores = np.concatenate((best[who], queries[who] @ data[leaves[x]].T), axis=1)
                places = np.concatenate((place[who], np.broadcast_to(leaves[x], (len(who), len(leaves[x])))), axis=1)
                top = np.argpartition(scores, -want, axis=1)[:, -want:]
                scores, places = np.take_along_axis(scores, top, 1), np.take_along_axis(places, top, 1)
                first = np.argsort(scores, axis=1)
                best[who], place[who] = np.take_along_axis(scores, first, 1), np.take_along_axis(places, first, 1)
        out: list[tuple[int, int, float]] = []
        for i, query in enumerate(query_ids.tolist()):
            found = place[i][best[i] > -np.inf]
            exact = (data[found] * queries[i]).sum(axis=1)
            rows = [(-score, owner, query) for score, p in zip(exact.tolist(), found) for owner in owners[p][: k + 1].tolist() if owner != query]
            out += [(query, owner, -score) for score, owner, _ in sorted(rows)[:k]]
        a, b, c = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": pa.array(c, pa.float64())})

    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for each row where `queries` holds, itself aside.

    vectors has vec_id and embedding.  Returns query_id, rank (from 1), vec_id and score (the product
    in double precision), ties to the smaller vec_id; fewer rows where there are fewer vectors.
    Vectors that are NULL, zero, or hold NULL, NaN or infinite parts take no part, nor do those of
    another length than most (the longer of two equally frequent ones).  An id that repeats
    with the same vector counts once."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")).where("vec_id IS NOT NULL").where(fine)
    rows = materialize(rows.dropDuplicates(["vec_id", "vector"]), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asked"), F.max(square).alias("longest"))
    most = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    length, n, asked, longest = most or (0, 0, 0, 0.0)
    parts, groups = -(-n // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    rows = rows.where(F.size("vector") == length)
    spread = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    blocks = rows.select("vec_id", "vector", F.lit(False).alias("asks"), spread(parts).alias("part"), every(groups).alias("group")).union(
        rows.where("asks").select("vec_id", "vector", "asks", every(parts).alias("part"), spread(groups).alias("group"))
    )
    found = blocks.groupBy("part", "group").applyInArrow(_search(k, longest), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of `embeddings` for every twentieth id."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
