"""Prepares a corpus for training: removes toxic documents and copies, mixes sources, encodes.

Each stage takes (spark, docs, folder), works on all documents that the stage before it kept,
and returns those it keeps itself; the last returns token ids.  `folder` holds the
`documents` table and the `labels` that the toxicity model learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.bpe import encode_texts, read_vocabulary
from hearth.llm.exact_dedup import exact_duplicates
from hearth.llm.mixing import Mix
from hearth.llm.near_dedup import near_duplicates
from hearth.llm.toxicity import fit_model, score_documents
from hearth.sources.tables import materialize


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of `docs` whose ids are not in `dropped`.

    Dropped ids are far fewer than kept ones.  They are stored, so that the planner knows their size: as
    long as it can send them to all tasks, texts stay where they are."""
    return docs.join(materialize(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less likely toxic than not."""
    model = fit_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, score_documents(docs, model).where("score >= 0.5"))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id."""
    return _without(docs, exact_duplicates(docs).where("NOT kept"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix of the sources takes them, in training order."""
    return Mix(docs).documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, (doc_id, tokens)."""
    return encode_texts(docs, read_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table, each stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
