"""Counts and base scores against plain Python; the filter against exact counts; held-out text."""

import os
import re
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearth.llm import language_model
from hearth.llm.words import words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), ""]


def plain(rows):
    """n_tokens, n_known, training tokens and base score of each text."""
    held_out = lambda i: crc32(str(i).encode()) % 5 == 1
    c = Counter(t for i, text in rows if not held_out(i) for t in tokens(text))
    total = sum(c.values())
    out = {}
    for i, text in rows:
        own = tokens(text)
        out[i] = (held_out(i), len(own), sum(c[t] > 0 for t in own), total, sum(log10((c[t] + 0.5) / (total + 0.5 * (len(c) + 1))) for t in own))
    return out


@pytest.mark.parametrize("frequent_bytes", [1 << 26, 5000, 1])
def test_base_scores(spark, tables, monkeypatch, frequent_bytes):
    monkeypatch.setattr(language_model, "FREQUENT_BYTES", frequent_bytes)
    folder = os.path.join(tables, "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = {r.doc_id: tuple(r)[1:] for r in language_model.scored_documents(spark, folder).collect()}
    want = plain(rows)
    assert found.keys() == want.keys()
    for i, row in want.items():
        assert found[i][:4] == row[:4] and found[i][4] == pytest.approx(row[4], rel=1e-9)


def test_filter_holds_counts(spark):
    rng = np.random.default_rng(5)
    keys, n = np.unique(rng.integers(0, 1 << 40, 20_000)), None
    n = np.ceil(7 * rng.pareto(1, len(keys)) + 7).astype(int)
    table = spark.createDataFrame(list(zip(keys.tolist(), n.tolist())), "key long, n long")
    own = language_model.build_filter(table, 7.0)
    ratio = own.counts(keys) / n
    assert (ratio > 0.8).all() and np.mean(ratio < 1.25) > 0.97
    others = np.setdiff1d(rng.integers(0, 1 << 40, 50_000), keys)
    assert np.mean(own.counts(others) > 0) < 0.03


def test_held_out_text_is_likelier_than_the_same_words_in_disorder(spark, documents):
    rng = np.random.default_rng(2)
    names = ["ann", "bob", "cy", "dora", "eli"]
    # Invented sentences of one pattern.
    text = lambda: " ".join(f"{rng.choice(names)} went to the {rng.choice(['sea', 'hill', 'town'])} with {rng.choice(names)} ." for _ in range(20))
    rows = [(i, text()) for i in range(300)]
    model = language_model.train(documents(rows))
    assert max(model.weights) > 0
    fresh = [text() for _ in range(20)]
    mixed = [" ".join(rng.permutation(x.split())) for x in fresh]
    found = {r.doc_id: r for r in language_model.score_documents(documents(list(enumerate(fresh + mixed))), model).collect()}
    for i in range(20):
        assert found[i].base_score == pytest.approx(found[i + 20].base_score)
        assert found[i].score > found[i].base_score + 20 and found[i].score > found[i + 20].score + 20


def test_shares_of_what_follows_a_word_come_to_one(documents):
    model = language_model.train(documents([(i, "a b a c a b b c c a " * 5) for i in range(400)]))
    (chunk,) = words(pa.array(["a a", "a b", "a c", "a"]))
    row, exact, shares = model.estimates(chunk)
    # The second token of each text: a, b, c and the end.
    second = np.flatnonzero(np.append(False, row[1:] == row[:-1]) & ~np.append([False] * 2, row[2:] == row[:-2]))
    assert len(second) == 4
    for weight in language_model.WEIGHTS:
        above, rest = language_model.mix(shares, (weight, weight))
        assert (above + rest * model.base(exact))[second].sum() == pytest.approx(1, abs=0.2 * weight + 0.01)


def test_odd_texts(documents):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "word " * 3000), (4, "word " * 3000), (5, "É é x"), (6, "y" * 100_000), (None, "word")]
    docs = documents(rows).withColumn("row", F.lit("x")).withColumn("n", F.lit("y"))
    model = language_model.train(docs)
    found = language_model.score_documents(docs, model, keep=("doc_id", "row")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.row) for r in found) == [(0, 2, 2, "x"), (1, 1, 1, "x"), (2, 1, 1, "x"), (3, 1, 1, "x"), (4, 3001, 3001, "x"), (4, 3001, 3001, "x"), (5, 4, 4, "x"), (6, 2, 2, "x")]
    nothing = language_model.train(documents([]))
    assert [(r.n_known, r.base_score, r.score) for r in language_model.score_documents(documents([(1, "a b")]), nothing).collect()] == [(0, 0, 0)]
    assert language_model.score_documents(documents([]), model).collect() == []


def test_a_model_in_slices_knows_every_run_of_words(spark, documents, monkeypatch):
    rng = np.random.default_rng(3)
    # Invented texts of rare words, each of which is in the corpus once or twice.
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 3000, 60)) for _ in range(400)]
    rows = [*enumerate(texts + texts[:100]), (900, None), (901, "")]
    fresh = [" ".join(rng.permutation(x.split())) for x in texts[:100]]
    found = []
    for whole in (1 << 20, 100):
        monkeypatch.setattr(language_model, "WHOLE", whole)
        monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
        model = language_model.train(documents(rows))
        assert (model.filter is None) == (whole == 100)
        model.weights = (0.25, 0.5)
        found.append({r.doc_id: r for r in language_model.score_documents(documents([*rows, *enumerate(fresh, 1000)]), model).collect()})
    one, sliced = found
    assert one.keys() == sliced.keys() and len(one) == 602
    for i, r in one.items():
        assert sliced[i][:4] == pytest.approx(r[:4]) and sliced[i].score == pytest.approx(r.score, abs=12)
    # What stands in the corpus is likelier than its words in disorder, though no run of them is frequent.
    gains = [sliced[i].score - sliced[1000 + i].score for i in range(100)]
    assert np.mean(np.array(gains) > 20) > 0.95
