"""Connected components of an edge list that may be as large as the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """For every id of the edges (a, b): the smallest id it is linked with, by any chain.

    Returns (id, component), one row per id.  Each round first links every node's larger
    neighbours, then its smaller ones, to the smallest of them, until each component is a
    star around its smallest id; that takes a number of rounds that grows with the
    logarithm of a chain's length.  Rounds are stored in the shared checkpoint folder, and
    only a count and a checksum reach the driver.  Self-links and repeated links are fine;
    rows with a NULL end are ignored; no links give no rows."""
    # A round reads its edges several times; stored, they are found only once.
    edges = materialize(_tidy(edges.select(F.col("a").alias("u"), F.col("b").alias("v")).where("u IS NOT NULL AND v IS NOT NULL AND u <> v")), "links")
    state = None
    while True:
        edges = materialize(_small_star(_large_star(edges)), "components")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger end u to its smaller end v."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return _tidy(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _tidy(moved.union(least.select("u", F.col("m").alias("v"))))
