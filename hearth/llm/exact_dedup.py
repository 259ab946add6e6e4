"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then one of the whole text.

Only DataFrame functions are used.  Each step looks at what the last one left: a text whose
length, or whose length and beginning, no other text has is done.  What moves between
machines is an id with a number or a hash, never a text; counts are summed before they are
shuffled, so that a text in a third of all rows is no heavier than others.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.tables import materialize

PREFIX_CHARACTERS = 200


def normal_text(text: str) -> Column:
    """The text with A-Z in lower case; NULL is empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose texts are the same but for the case of A-Z.

    Returns doc_id, keep_id (the largest id of the group, whose row stays), group_size (its
    number of rows), kept and text_sha256, one row for each row of `docs`; other columns are ignored,
    whatever their names.  NULL counts as the empty text, and all empty texts are one
    group.  Rows that repeat an id and its text count singly in group_size and stay or go
    together; rows that share only an id are judged by their own texts.  A row without an id stays only if
    no row with an id has its text.  An empty table gives an empty result."""
    texts = docs.select(F.col(id_column).alias("doc_id"), normal_text(text_column).alias("text"))
    length = F.octet_length("text").alias("length")
    sizes = materialize(texts.select("doc_id", length, F.xxhash64(F.substring("text", 1, PREFIX_CHARACTERS)).alias("prefix")), "sizes")

    def shared(rows: DataFrame, *key: str) -> DataFrame:
        return rows.join(rows.groupBy(*key).count().where("count > 1"), list(key), "left_semi")

    left = materialize(shared(shared(sizes, "length"), "length", "prefix").select("doc_id").distinct(), "same-beginnings")
    # Hashes are taken where the texts lie: to bring texts to their ids would move the corpus.
    hashed = texts.select("doc_id", length, F.unhex(F.sha2("text", 256)).alias("hash"))
    # Only texts that are left take part in groups; the others have no group to join.
    open_hash = F.when(F.col("open") | F.col("doc_id").isNull(), F.col("hash")).alias("open_hash")
    whole = materialize(hashed.join(left.withColumn("open", F.lit(True)), "doc_id", "left").select("doc_id", "length", "hash", open_hash), "hashes")
    groups = whole.where("open_hash IS NOT NULL").groupBy("length", "open_hash").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return whole.join(groups, ["length", "open_hash"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("keep_id").isNull() | F.col("keep_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
        F.lower(F.hex("hash")).alias("text_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the `documents` table, with each text's SHA-256 for later look-ups."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""
