"""Collocations against plain counts over whole texts."""

import os
import re
from collections import Counter

import pytest

from hearth.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least=10, top=2000):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(own)
            f.update((lang, *own[i : i + k]) for k in (1, 2, 3) for i in range(len(own) - k + 1))
    found = []
    for (lang, *own), a in f.items():
        if len(own) < 2 or a < least:
            continue
        cuts = [(10**6 * a * a // (f[(lang, *own[:k])] * f[(lang, *own[k:])]), k) for k in range(1, len(own))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(own).encode(), f[(lang, *own[:k])], f[(lang, *own[k:])]))
    around = Counter()
    for (lang, *own), a in f.items():
        if len(own) == 3 and a >= least:
            for pair in (own[:2], own[1:]):
                around[lang, " ".join(pair).encode()] = max(a, around[lang, " ".join(pair).encode()])
    kept = sorted(x for x in found if 100 * around[x[0], x[3]] < 50 * -x[2])
    rank, out = Counter(), []
    for lang, score, a, phrase, left, right in kept:
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return out


def test_whole_documents(spark, tables):
    folder = os.path.join(tables, "sf0.01")
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    found = sorted(map(tuple, phrases.document_collocations(spark, folder).collect()))
    assert found == sorted(plain(rows)) and len(found) > 500


def test_odd_texts(documents):
    texts = [None, "", " ,. ", "a b" * 30, "New York\tCity.new york city\x0bNEW YORK, new  york city " * 4, "x " * 3000, "é é, É é " * 9, "in in in in " * 5, "word"]
    rows = [(i, text, lang) for i, text in enumerate(texts * 2) for lang in ("en", None, "")]
    found = phrases.collocations(phrases.frequent_phrases(documents(rows)), 7).collect()
    assert sorted(map(tuple, found)) == sorted(plain([(r[2], r[1]) for r in rows], top=7))
    assert phrases.collocations(phrases.frequent_phrases(documents([]))).collect() == []


def test_products_beyond_64_bits(spark):
    counts = [("en", None, 10**15), ("en", "a", 8 * 10**12 + 1), ("en", "b", 9 * 10**12 + 7), ("en", "a b", 7 * 10**12 + 3)]
    found = phrases.collocations(spark.createDataFrame(counts, "lang string, phrase string, n long")).first()
    assert found.score == 10**6 * (7 * 10**12 + 3) ** 2 // ((8 * 10**12 + 1) * (9 * 10**12 + 7))


@pytest.mark.parametrize("longest", [1, 2])
def test_shorter_phrases_only(documents, longest):
    rows = [(1, "to be or not to be " * 10)]
    found = {r.phrase: r.n for r in phrases.frequent_phrases(documents(rows), longest).collect()}
    assert found[None] == 60 and found["to"] == 20 and found.get("to be") == (20 if longest == 2 else None)
