"""The stages of the corpus pipeline, each on what the one before it kept."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def corpus(spark, documents, tmp_path):
    """Documents with labels in a folder.  The insult stands for any word that labels mark."""

    def build(rows, marked=()):
        docs = documents(rows).withColumns({"length": F.lit("x"), "dropped": F.lit(1)})
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        labels = [(r[0], int(r[0] in marked)) for r in rows if r[0] is not None]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)

    return build


def text(number, words=60):
    return " ".join(f"w{(number * 7919 + i * i * 31) % 5003}" for i in range(words))


def test_each_stage_takes_effect(spark, corpus):
    rows = [(i, text(i) + (". you oaf" if i % 10 == 0 else "")) for i in range(400)]
    rows += [(500, text(1).upper()), (501, text(2) + " end"), (502, None), (503, ""), (504, "漢 é")]
    docs, folder = corpus(rows, marked={i for i in range(0, 400, 10)})
    clean = STAGES["toxicity"](spark, docs, folder)
    assert clean.columns == docs.columns
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    assert ids(docs) - ids(clean) == set(range(0, 400, 10))
    single = STAGES["exact_dedup"](spark, clean, folder)
    assert ids(clean) - ids(single) == {1, 502}
    apart = STAGES["near_dedup"](spark, single, folder)
    assert ids(single) - ids(apart) == {501}
    mixed = STAGES["mixing"](spark, apart, folder)
    assert mixed.columns == docs.columns and ids(mixed) <= ids(apart) and mixed.count() > apart.count()
    tokens = STAGES["encoding"](spark, mixed, folder)
    assert tokens.count() == mixed.count()


def test_odd_tables(spark, corpus):
    docs, folder = corpus([(None, None, None, None), (1, None, None, None), (2, "a b", None, None), (2, "a b", None, None)])
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() <= 2
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_the_whole_run_keeps_clean_documents(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    assert corpus_pipeline.run(spark, folder).count() > 0
