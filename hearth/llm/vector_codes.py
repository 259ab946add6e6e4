"""Compresses vectors: each is cut into parts, and a part becomes the index of its codebook's nearest entry.

Codebooks are fitted to all vectors by Lloyd's rounds of assignment and averaging.  All numbers are
whole, so a result doesn't depend on how rows are spread.  After a round most entries stay where they
were.  A part whose own entry stayed keeps its exact distance and looks only at entries that moved;
other parts look at all entries.

Vectors never leave their task's rows: what is gathered are sums for each entry, as many as the
codebooks have numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.sources.tables import WorkTables

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Squared distances must fit 64 bits.
LARGEST_SUM = 1 << 62

Books = list[np.ndarray]
Arrow = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass
class Compressed:
    """codes: vec_id, the columns kept, codes (an index for each part) and distances (squared, for each part).
    books: for each part its entries, one in a row."""

    codes: DataFrame
    books: Books

    def fingerprint(self) -> str:
        """SHA-256 of all entries' numbers by part, entry and position, with commas between them."""
        return sha256(",".join(str(x) for book in self.books for x in book.ravel().tolist()).encode()).hexdigest()


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def nearest_entries(part: np.ndarray, book: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry and squared distance, ties to the lower index.

    codes and distances hold for the entries before those marked in `moved` changed."""
    lost = moved[codes]
    code, distance = np.where(lost, len(book), codes), np.where(lost, np.iinfo(np.int64).max, distances)
    everyone, again = np.arange(len(part)), np.flatnonzero(lost)
    for index, entry in enumerate(book):
        rows = everyone if moved[index] else again
        new, old = ((part[rows] - entry) ** 2).sum(axis=1), distance[rows]
        nearer = rows[(new < old) | ((new == old) & (index < code[rows]))]
        code[nearer], distance[nearer] = index, ((part[nearer] - entry) ** 2).sum(axis=1)
    return code, distance


def _assign(edges: list[int], books: Books, moved: list[np.ndarray]) -> Arrow:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, codes, distances = (_matrix(batch[c], batch.num_rows) for c in ("vector", "codes", "distances"))
            found = [nearest_entries(vectors[:, a:b], *own, codes[:, p], distances[:, p]) for p, (a, b, *own) in enumerate(zip(edges, edges[1:], books, moved))]
            codes, distances = (np.stack(x, axis=1) for x in zip(*found))
            yield pa.record_batch([*batch.columns[:-2], _lists(codes), _lists(distances)], batch.schema.names)

    return run


def _sums(edges: list[int]) -> Arrow:
    """For each number of each entry: the sum over its parts, and how many they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((ENTRIES, edges[-1]), np.int64), np.zeros((ENTRIES, edges[-1]), np.int64)
        for batch in batches:
            vectors, codes = (_matrix(batch[c], batch.num_rows) if batch.num_rows else np.zeros((0, edges[-1]), np.int64) for c in ("vector", "codes"))
            for p, (a, b) in enumerate(zip(edges, edges[1:])):
                for entry in np.unique(codes[:, p]):
                    own = codes[:, p] == entry
                    total[entry, a:b] += vectors[own, a:b].sum(axis=0)
                    n[entry, a:b] += np.count_nonzero(own)
        entry, place = np.nonzero(n)
        yield pa.record_batch([pa.array(entry), pa.array(place), pa.array(total[entry, place]), pa.array(n[entry, place])], ["entry", "place", "total", "n"])

    return run


def compress(vectors: DataFrame, keep: tuple[str, ...] = ()) -> Compressed:
    """Fit codebooks to the column `embedding` of `vectors`, and code every row by them.

    A number x counts as floor(SCALE * x).  Codebooks start as the parts of the rows with the ENTRIES
    smallest ids, fewer if there are fewer rows; entries that no part chooses stay as they are.  Columns named in `keep` are
    carried along, others are ignored.  Rows whose vector is NULL, or holds NULL, NaN or infinite numbers, are left out.
    Vectors of another length than that of the smallest id can't share its codebooks: they have
    NULL codes.  Repeated rows are coded like others.  Numbers so large that squared distances pass 64 bits raise a ValueError."""
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x * SCALE))
    rows = vectors.where(fine).select(F.col("vec_id").cast("long").alias("vec_id"), *keep, whole.alias("vector"))
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").collect()
    length = len(first[0].vector) if first else 0
    first = [r.vector for r in first if len(r.vector) == length]
    same = F.size("vector") == length
    largest = rows.where(same).agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0
    if length * (2 * largest) ** 2 > LARGEST_SUM:
        raise ValueError(f"numbers of up to {largest / SCALE:g} are too large to compare vectors of {length} exactly")
    edges = [length * p // PARTS for p in range(PARTS + 1)]
    start = np.array(first, np.int64).reshape(len(first), length)
    books = [start[:, a:b] for a, b in zip(edges, edges[1:])]
    moved = [np.ones(len(first), bool)] * PARTS
    none = F.array_repeat(F.lit(0).cast("long"), PARTS)
    coded = rows.where(same).select("*", none.alias("codes"), none.alias("distances"))
    work = WorkTables(spark, "vector-codes")
    for last in [False] * ROUNDS + [True]:
        coded = work.store("codes", coded.mapInArrow(_assign(edges, books, moved), coded.schema))
        if last or not len(start):
            break
        found = coded.select("vector", "codes").mapInArrow(_sums(edges), "entry long, place long, total long, n long")
        means = start.copy()
        means[:] = np.concatenate(books, axis=1)
        for r in found.groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            means[r.entry, r.place] = r.total // r.n
        new = [means[:, a:b] for a, b in zip(edges, edges[1:])]
        moved = [(a != b).any(axis=1) for a, b in zip(new, books)]
        books = new
    others = rows.where(~same).select("vec_id", *keep, *[F.lit(None).cast(T.ArrayType(T.LongType())).alias(c) for c in ("codes", "distances")])
    return Compressed(coded.drop("vector").union(others), books)


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all rows of `embeddings`, how far they are from the vectors, and that summed by label."""
    found = compress(spark.read.parquet(f"{folder}/embeddings.parquet"), keep=("label",))
    total = F.aggregate("distances", F.lit(0).cast("long"), lambda a, x: a + x)
    code = F.array_join(F.transform("codes", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    rows = found.codes.select("vec_id", "label", code.alias("code"), total.alias("error"))
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = rows.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(found.fingerprint()).alias("codebooks_sha256"))
