"""Near-duplicate documents by MinHash signatures and an inverted join on their coordinates.

A document's set holds its distinct shingles: runs of five words, A-Z in lower case.  Two
documents are linked when their sets' Jaccard similarity reaches a threshold.  The search:

1. Documents with equal sets form a class; one of each class goes on.
2. A signature of 64 coordinates is taken of each set.  Linked documents agree in a least
   number of them that the threshold sets (34 at 0.8, 38 at 0.85), but for one pair in three
   million whose similarity is exactly the threshold.
3. Documents are posted under coordinate-value pairs.  Whoever shares 34 of 64 values shares
   one of any 31, so each document is posted only under its 31 rarest (the prefix); the long
   lists that common passages make are skipped.  Any fixed order of the values is right; a
   frequency table of fixed size makes it a good one.
4. Each list is joined to its smallest document, its pivot, and pairs that agree in enough
   coordinates are confirmed on the full sets.  These links make components.  Members outside
   the largest component of a list are held against the others of the list, in blocks of
   bounded size: first by signature, which names the members that agree with any of another
   component, then these on their full sets.  Blocks return links of a spanning forest, never
   all pairs.  Only texts of agreeing documents move.
5. Links and classes make connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.graph import connected_components
from hearth.llm.words import mixed, run_hashes, words
from hearth.sources.tables import materialize

SHINGLE_WORDS = 5
COORDINATES = 64
#: Share of the pairs at exactly the threshold whose signatures may agree too little to be found.
MISSED = 1 / 3e6
#: Counters of the frequency table that orders coordinate values; its size doesn't grow with the data.
COUNTERS = 1 << 20
#: Most documents, and about the most shingles, of one side of a comparison block.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 17

_RANDOM = np.random.default_rng(20)
_FLIP = _RANDOM.integers(0, 1 << 32, COORDINATES, dtype=np.uint32)[:, None]
_FACTOR = _RANDOM.integers(0, 1 << 32, COORDINATES, dtype=np.uint32)[:, None] | np.uint32(1)


def least_matches(percent: int) -> int:
    """In how many coordinates documents of this similarity agree, but for a share of MISSED."""
    chance, missed = percent / 100, 0.0
    for matches in range(COORDINATES):
        missed += comb(COORDINATES, matches) * chance**matches * (1 - chance) ** (COORDINATES - matches)
        if missed > MISSED:
            return matches
    return COORDINATES


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words has itself as its
    one shingle, a text without words or NULL has none."""
    for chunk in words(column):
        hashes = chunk.hashes(fold_case=True)
        runs = run_hashes(hashes, SHINGLE_WORDS)
        for start, end in zip(chunk.bounds[:-1], chunk.bounds[1:]):
            n = end - start
            own = runs[start : end - SHINGLE_WORDS + 1] if n >= SHINGLE_WORDS else run_hashes(hashes[start:end], n) if n else hashes[:0]
            own = np.sort(own)
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            yield own[keep]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of the random orders over the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(out, ((low[None, at : at + 1024] ^ _FLIP) * _FACTOR).min(axis=1), out=out)
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, low, high, marks = [], [], [], []
        for own in shingle_sets(batch["text"]):
            n.append(len(own))
            low.append(int(own.sum(dtype=np.uint64)) - (1 << 63))
            high.append(int(mixed(own).sum(dtype=np.uint64)) - (1 << 63))
            marks.append(signature(own).tobytes() if len(own) else None)
        yield pa.record_batch(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(marks, pa.binary())],
            ["doc_id", "n_shingles", "set_low", "set_high", "signature"],
        )


def _values(column: pa.Array) -> np.ndarray:
    """A 64-bit name for each coordinate with its value, a row per document."""
    return mixed((_marks(column).astype(np.uint64) << np.uint64(8)) | np.arange(COORDINATES, dtype=np.uint64))


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        counts += np.bincount((_values(batch["signature"]) % np.uint64(COUNTERS)).astype(np.int64).ravel(), minlength=COUNTERS)
    slots = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])


def _postings(classes: DataFrame, matches: int) -> DataFrame:
    """(value, doc_id) for the rarest coordinate values of each document."""
    table = classes.select("signature").mapInArrow(_count_values, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[table["slot"].to_numpy()] = table["n"].to_numpy()
    prefix = COORDINATES - matches + 1
    # Ranks instead of counts leave the order as it is and fit four bytes.
    shared = classes.sparkSession.sparkContext.broadcast(np.unique(frequency, return_inverse=True)[1].astype(np.uint32))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _values(batch["signature"])
            rank = shared.value[(values % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
            order = np.argsort((rank << np.uint64(32)) | (values >> np.uint64(32)), axis=1)[:, :prefix]
            yield pa.record_batch(
                [pa.array(np.take_along_axis(values, order, 1).ravel().view(np.int64)), pa.array(np.repeat(batch["doc_id"].to_numpy(), prefix))],
                ["value", "doc_id"],
            )

    return classes.select("doc_id", "signature").mapInArrow(post, "value long, doc_id long")


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, of sorted distinct values."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    joint = np.concatenate((a, b))
    joint.sort()
    common = int(np.count_nonzero(joint[1:] == joint[:-1]))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _marks(column: pa.Array) -> np.ndarray:
    """Signatures as rows of coordinates."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _compare_pivots(matches: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            agrees = (_marks(batch["signature"]) == _marks(batch["pivot_signature"])).sum(axis=1) >= matches
            yield pa.record_batch([batch["pivot"], batch["doc_id"], batch["n_shingles"], pa.array(agrees)], ["pivot", "doc_id", "n_shingles", "agrees"])

    return run


def _agreeing(matches: int):
    """The rows of one block whose document may be linked with one of another component in it."""

    def run(table: pa.Table) -> pa.Table:
        ids, first, row = np.unique(table["doc_id"].to_numpy(), return_index=True, return_inverse=True)
        marks, group = _marks(table["signature"])[first], table["component"].to_numpy()[first]
        found = np.zeros(len(ids), bool)
        for i in np.unique(row[table["seeks"].to_numpy()]):
            near = ((marks == marks[i]).sum(axis=1) >= matches) & (group != group[i])
            found |= near
            found[i] |= near.any()
        return table.drop_columns("signature").filter(pa.array(found[row]))

    return run


def _confirm_pivots(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [similar(a, b, percent) for a, b in zip(shingle_sets(batch["pivot_text"]), shingle_sets(batch["text"]))]
            yield pa.record_batch([batch["pivot"], batch["doc_id"], pa.array(linked, pa.bool_())], ["pivot", "doc_id", "linked"])

    return run


def _forest(percent: int, least: int):
    """Links that connect the documents of one block as all its links would."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, seeks = table["doc_id"].to_numpy(), table["seeks"].to_numpy(zero_copy_only=False)
        ids, first = np.unique(ids, return_index=True)
        seeks = np.isin(ids, table["doc_id"].to_numpy()[seeks])
        text = table["text"].take(pa.array(first)).combine_chunks()
        sets = list(shingle_sets(text if isinstance(text, pa.Array) else text.chunk(0)))
        marks = np.array([signature(x) for x in sets])
        # Shingles numbered within the block, so that an intersection is a count in a table of flags.
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        size = np.array([len(x) for x in sets])
        sets, own = np.split(codes, np.cumsum(size)[:-1]), np.zeros(len(values), bool)
        group, a, b = table["component"].to_numpy()[first], [], []
        for i in np.flatnonzero(seeks):
            matches = (marks == marks[i]).sum(axis=1)
            fits = 100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])
            near = np.flatnonzero((matches >= least) & (group != group[i]) & fits)
            own[sets[i]] = True
            for j in near[np.argsort(-matches[near], kind="stable")]:
                if group[j] == group[i]:
                    continue
                common = np.count_nonzero(own[sets[j]])
                if 100 * common >= percent * (size[i] + size[j] - common):
                    group = np.where(group == group[j], group[i], group)
                    a.append(ids[i])
                    b.append(ids[j])
            own[sets[i]] = False
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _links(texts: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents of `classes` as all links between them would."""
    matches = least_matches(percent)
    postings = materialize(_postings(classes, matches), "postings")
    lists = postings.groupBy("value").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    followers = postings.join(lists, "value").where("doc_id <> pivot").select("pivot", "doc_id").distinct()
    marks = classes.select("doc_id", "signature")
    compared = followers.join(classes.select("doc_id", "signature", "n_shingles"), "doc_id").join(marks.toDF("pivot", "pivot_signature"), "pivot")
    followers = materialize(compared.mapInArrow(_compare_pivots(matches), "pivot long, doc_id long, n_shingles long, agrees boolean"), "followers")
    near = followers.where("agrees").select("pivot", "doc_id")
    wanted = materialize(near.select("doc_id").union(near.select("pivot")).distinct(), "candidates")
    bodies = materialize(texts.join(wanted, "doc_id", "left_semi"), "bodies")
    pairs = near.join(bodies, "doc_id").join(bodies.select(F.col("doc_id").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
    confirmed = materialize(pairs.mapInArrow(_confirm_pivots(percent), "pivot long, doc_id long, linked boolean"), "confirmed")

    # Documents of one list may still be linked where they are in different components.  Of two
    # such documents one at least is outside the list's largest component: these seek the others.
    won = confirmed.where("linked").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    joined = connected_components(won).withColumnRenamed("id", "doc_id")
    held = followers.join(joined, "doc_id", "left").select("pivot", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    held = materialize(held, "components")
    parts = held.groupBy("pivot", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    lists = parts.groupBy("pivot").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), F.max(F.struct("n", "component", "size")).alias("largest")).where("n > largest.n")
    sides = lambda n, size: F.greatest(F.ceil(n / BLOCK), F.least(n, F.ceil(size / BLOCK_SHINGLES)))
    n, size = F.col("n"), F.col("size")
    lists = lists.select("pivot", F.col("largest.component").alias("largest"), sides(n - F.col("largest.n"), size - F.col("largest.size")).alias("rows"), sides(n, size).alias("columns"))
    # Signatures are joined once to each member, before members are copied to their blocks.
    members = materialize(held.join(lists, "pivot").join(marks, "doc_id"), "members")
    place = lambda parts: F.pmod(F.xxhash64("doc_id"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    kept = ["pivot", "doc_id", "component", "signature"]
    seekers = members.where("component <> largest").select(*kept, F.lit(True).alias("seeks"), place("rows").alias("row"), every("columns").alias("column"))
    others = members.select(*kept, F.lit(False).alias("seeks"), every("rows").alias("row"), place("columns").alias("column"))
    blocks = seekers.union(others).groupBy("pivot", "row", "column")
    blocks = materialize(blocks.applyInArrow(_agreeing(matches), "pivot long, doc_id long, component long, seeks boolean, row long, column long"), "blocks")
    wanted = materialize(blocks.select("doc_id").distinct(), "candidates")
    blocks = blocks.join(materialize(texts.join(wanted, "doc_id", "left_semi"), "bodies"), "doc_id")
    found = blocks.groupBy("pivot", "row", "column").applyInArrow(_forest(percent, matches), "a long, b long")
    return won.union(found)


def near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `percent` / 100 or more, by any chain.

    Returns doc_id, n_shingles, component_id (the smallest id of the group) and kept (whether
    it is this one), one row for each row of `docs`; other columns are ignored, whatever
    their names.  `percent` must be 80 or more: below that, signatures of 64 coordinates tell too little.  NULL, empty and blank texts have no shingles and stay alone.  Texts with
    equal sets are linked; repeated rows of one id are one document and get equal results.
    An empty table gives an empty result."""
    if not 80 <= percent <= 100:
        raise ValueError("percent must be between 80 and 100")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sets = materialize(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_low long, set_high long, signature binary"), "signatures")
    key = ["n_shingles", "set_low", "set_high"]
    first = sets.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    members = materialize(sets.join(first, key, "left").select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"), F.when(F.col("class_id") == F.col("doc_id"), F.col("signature")).alias("signature")), "classes")
    classes = members.where("signature IS NOT NULL").dropDuplicates(["doc_id"])
    components = connected_components(_links(texts, classes, percent)).withColumnRenamed("id", "class_id")
    return (
        members.drop("signature")
        .join(components, "class_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
