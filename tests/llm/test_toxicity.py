"""Held-out accuracy, and the sentences found.  The insults stand for any words that labels mark."""

import os
import random

import pytest
from pyspark.sql import functions as F

from hearth.llm import toxicity


def test_held_out_accuracy(spark, tables):
    folder = os.path.join(tables, "sf0.1")
    scored = toxicity.toxic_documents(spark, folder)
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic = [r for r in rows if r.toxic]
    # About a tenth of the toxic labels here stand on texts without an offensive word.
    assert sum(r.predicted for r in toxic) >= 0.85 * len(toxic)
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.01 * len(rows)


@pytest.fixture
def model(spark, documents):
    rng = random.Random(3)
    plain = [f"word{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(600):
        sentences = [" ".join(rng.choices(plain, k=8)) for _ in range(rng.randrange(1, 30))]
        if i % 4 == 0:
            sentences[rng.randrange(len(sentences))] += rng.choice([" Dunce", " oaf,", " numpty"])
        rows.append((i, ". ".join(sentences) + "."))
        labels.append((i, int(i % 4 == 0)))
    return toxicity.fit_model(documents(rows), spark.createDataFrame([*labels, (None, 1), (5, None), (9999, 1)], "doc_id long, toxic int"))


def test_sentences_and_odd_rows(documents, model):
    rows = [(1, None), (2, ""), (3, "..."), (4, "word1 word2. You DUNCE! word3"), (4, "word1"), (5, "word5 word6 " * 50_000), (6, "É漢🙂 numpty é\nword4")]
    docs = documents(rows).withColumn("score", F.lit("x"))
    scores = sorted((r.doc_id, r.score >= 0.5) for r in toxicity.score_documents(docs, model).collect())
    assert scores == [(1, False), (2, False), (3, False), (4, False), (4, True), (5, False), (6, True)]
    found = {(r.doc_id, r.sentence) for r in toxicity.offending_sentences(docs, model).collect()}
    assert found == {(4, "You DUNCE"), (6, "É漢🙂 numpty é")}
    assert toxicity.score_documents(documents([]), model).collect() == []


def test_length_alone_is_not_toxic(documents, model):
    rng = random.Random(8)
    clean = [" ".join(f"word{rng.randrange(300)}" for _ in range(8)) for _ in range(50_000)]
    scores = {r.doc_id: r.score for r in toxicity.score_documents(documents([(1, ". ".join(clean)), (2, ". ".join([*clean, "an oaf"]))]), model).collect()}
    assert scores[1] < 0.5 < scores[2]


def test_without_labels_nothing_is_toxic(spark, documents):
    docs = documents([(1, "a b"), (2, "c")])
    model = toxicity.fit_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.01 for r in toxicity.score_documents(docs, model).collect())
