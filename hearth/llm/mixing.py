"""Mixing the documents of several sources to target weights, over any number of output shards.

Each source's documents stand in a random order that fixes a line of words; a second pass over
the source continues it.  The mix takes the line up to the source's target, cut in blocks of
equal length, so that a source's quota is a whole number of blocks.

Quotas are split among output shards by a tree: at its root all blocks, at each node the blocks of
every source drawn at random for one half of the shards, without replacement, so that all quotas
are kept exactly.  The draw is the multivariate hypergeometric one.  Every shard walks down
the tree by itself, since a node's draw depends only on its place; so no step sees all blocks.
A shard then holds blocks that no other has, shuffled among each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearth.sources.tables import materialize

#: Words of a block at most, and blocks of an output shard at most.
BLOCK_WORDS, SHARD_BLOCKS = 20_000, 500
#: Parts of each source's random order that are added up by themselves.
PARTS = 4096


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _version() -> Column:
    """Tells rows apart that share an id, by source and text."""
    return F.xxhash64(F.col("source").isNull(), F.col("source").cast("string"), "text")


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take of each source: `share` times all words, divided by weight, but from no source
    more than `most` times its own words; what that cuts off goes to the others by weight."""
    left, open_sources, out = share * sum(sizes.values()), {s for s in sizes if sizes[s] and weights.get(s, 0) > 0}, dict.fromkeys(sizes, 0.0)
    while open_sources:
        unit = left / sum(weights[s] for s in sorted(open_sources, key=str))
        full = {s for s in open_sources if unit * weights[s] > most * sizes[s]}
        for s in full or open_sources:
            out[s] = most * sizes[s] if full else unit * weights[s]
        left -= sum(out[s] for s in full)
        open_sources = open_sources - full if full else set()
    return out


def _shard_blocks(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first block and the number of blocks of each source that a shard gets."""
    first, low, high = np.zeros_like(quotas), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(quotas, int(quotas.sum()) * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            quotas, high = draw, middle
        else:
            first, quotas, low = first + draw, quotas - draw, middle
    return first, quotas


def _on_line(docs: DataFrame, seed: int) -> DataFrame:
    """Adds `middle`: where the middle of each document lies on its source's line of words.  Rows that
    repeat an id, source and text have one place together, that of the last of them."""
    docs = docs.withColumn("place", F.xxhash64("doc_id", "version", F.lit(seed))).withColumn("part", F.pmod("place", F.lit(PARTS)))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = docs.groupBy("source_no", "part").agg(F.sum("size").alias("words")).select("source_no", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source_no", "part").orderBy("place", "doc_id", "version").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return docs.withColumn("upto", F.sum("size").over(inside)).join(parts, ["source_no", "part"]).withColumn("middle", F.col("base") + F.col("upto") - F.col("size") / 2)


class Mix:
    """A mix of `docs` (doc_id, source, text) by `weights`, a positive number for each source's name.

    A source without a weight is left out.  NULL is a source like others; documents without
    words are never taken.  Rows that share only an id are documents of their own; rows that repeat
    an id, source and text are taken equally often.  The same input and seed give the same mix.  The sources' names, sizes and weights are kept on the
    driver, as a mix is described by naming each of its sources.

    sizes: (doc_id, version, source, size), a row for each document, stored; version tells documents
    apart that share an id.  source_sizes, targets: words of each source,
    and those to take.  draws: (doc_id, version, epoch, shard, place), a row for each time that a
    document is taken; shards are numbered, and place orders a shard."""

    def __init__(self, docs: DataFrame, weights: Mapping[str | None, float] | None = None, share: float = 1.5, most: int = 2, seed: int = 0):
        spark = docs.sparkSession
        self.sizes = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), _version().alias("version"), F.col("source").cast("string").alias("source"), word_count("text").alias("size")), "word-counts")
        self.source_sizes = {r.source: r.size for r in self.sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
        names = sorted(self.source_sizes, key=lambda s: (s is None, s or ""))
        self.weights = default_weights(names) if weights is None else weights
        self.targets = targets(self.source_sizes, self.weights, share, most)
        quotas = np.array([int(np.ceil(self.targets[s] / BLOCK_WORDS)) for s in names], np.int64)
        shards = max(1, -(-int(quotas.sum()) // SHARD_BLOCKS))
        # Blocks are dealt in an order of their own: number i is block (i * step + turn) % quota.
        rng, rows = np.random.default_rng([seed, 1]), []
        for number, (name, quota) in enumerate(zip(names, quotas.tolist())):
            step = next(x for x in iter(lambda: int(rng.integers(1, quota + 1)), None) if gcd(x, quota) == 1) if quota else 1
            rows.append((name, number, self.source_sizes[name], float(self.targets[name]), quota, step, int(rng.integers(0, quota + 1))))
        self.sources = spark.createDataFrame(rows, "source string, source_no int, source_size long, target double, quota long, step long, turn long")

        def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for shard in frame["id"]:
                    first, n = _shard_blocks(quotas, shards, shard, seed)
                    number = np.repeat(np.arange(len(n)), n)
                    dealt = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
                    yield pd.DataFrame({"source_no": number, "dealt": dealt, "shard": shard})

        blocks = spark.range(shards).mapInPandas(deal, "source_no int, dealt long, shard long").join(self.sources, "source_no")
        blocks = blocks.select("source_no", ((F.col("dealt") * F.col("step") + F.col("turn")) % F.col("quota")).alias("block"), "shard")
        named = self.sizes.join(self.sources, self.sizes.source.eqNullSafe(self.sources.source)).drop("source")
        taken = _on_line(named, seed).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).withColumn("at", F.col("epoch") * F.col("source_size") + F.col("middle"))
        taken = taken.where("size > 0 AND at < target").withColumn("block", F.floor(F.col("at") * F.col("quota") / F.col("target")))
        self.draws = taken.join(blocks, ["source_no", "block"]).select("doc_id", "version", "epoch", "shard", F.xxhash64("doc_id", "version", "epoch", F.lit(seed + 1)).alias("place"))

    def documents(self, docs: DataFrame) -> DataFrame:
        """The rows of `docs` that the mix takes, as often as it takes them, each shard's rows
        together and in its random order."""
        draws = self.draws.groupBy(F.col("doc_id").alias("__id"), F.col("version").alias("__version")).agg(F.collect_set(F.struct("shard", "place")).alias("__draws"))
        same = F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (_version() == F.col("__version"))
        taken = docs.join(draws, same).withColumn("__draw", F.explode("__draws"))
        shard, place = F.col("__draw.shard"), F.col("__draw.place")
        return taken.repartitionByRange(shard, place).sortWithinPartitions(shard, place).select(docs.columns)


def default_weights(names: list[str | None]) -> dict[str | None, float]:
    """5, 2, 1 and again, for sources by name, NULL last."""
    return {name: (5.0, 2.0, 1.0)[i % 3] for i, name in enumerate(names)}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix takes of each row of `documents`, with its source's target."""
    mix = Mix(spark.read.parquet(f"{folder}/documents.parquet"))
    # A document's second time follows its first, so the last one tells their number.
    times = mix.draws.groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of")).agg((F.max("epoch") + 1).alias("times"))
    sizes = mix.sizes.join(mix.sources.select(F.col("source").alias("name"), "source_size", "target"), F.col("source").eqNullSafe(F.col("name")))
    sizes = sizes.join(times, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
    return sizes.select("doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken"))
