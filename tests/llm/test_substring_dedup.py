"""Removed words against a search of every window."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hearth.llm import substring_dedup


def by_search(rows):
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    least = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            least.setdefault(tuple(texts[i][k : k + 50]), i)
    out = {}
    for i, found in texts.items():
        gone = {j for k in range(len(found) - 49) if least[tuple(found[k : k + 50])] < i for j in range(k, k + 50)}
        out[i] = (len(found), len(gone), " ".join(w for j, w in enumerate(found) if j not in gone))
    return out


def test_equals_search_of_all_windows(documents):
    rng = random.Random(2)
    fresh = lambda n: [rng.choice("abcdeéA") + str(rng.randrange(500)) for _ in range(n)]
    passages = [fresh(n) for n in (49, 50, 51, 80, 300)]
    texts = [None, "", " \n", "word", "the " * 400, "the " * 900, " ".join(passages[1]), "\t".join(passages[1]), "  ".join(passages[1]).upper()]
    for _ in range(120):
        parts = [fresh(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice(passages), fresh(rng.randrange(30))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(w for part in parts for w in part))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    found = substring_dedup.remove_repeats(documents(rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == by_search(rows)
    assert len(found) == len(rows)


def test_each_row_of_a_repeated_id_is_cut_by_its_own_text(documents):
    passage, other = [" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab"]
    rows = [(1, passage), (2, f"x {passage}"), (2, "short"), (2, f"x {passage}"), (2, f"{other} {passage} y"), (3, other), (None, passage), (None, None)]
    found = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(documents(rows)).collect()]
    cut = [(1, 60, 0, passage), (2, 61, 60, "x"), (2, 61, 60, "x"), (2, 1, 0, "short"), (2, 121, 60, f"{other} y"), (3, 60, 60, ""), (None, 60, 0, passage), (None, 0, 0, "")]
    assert sorted(found, key=str) == sorted(cut, key=str)


def test_words_with_equal_hashes_are_told_apart():
    """Thue-Morse words and their mirror images have the same hash."""
    word = "a"
    while len(word) < 4096:
        word += word.translate(str.maketrans("ab", "ba"))
    mirrored = word.translate(str.maketrans("ab", "ba"))
    plain = " ".join(f"w{i}" for i in range(49))
    texts = [f"{plain} {word}", f"{plain} {mirrored}", f"{plain} {word}", f"{plain} {mirrored}"]
    rows = pa.table({"packed": pa.array([t.encode() for t in texts])})
    windows = substring_dedup._windows(rows)
    assert len(set(windows.hashes.tolist())) == 1
    assert substring_dedup._seen_before(windows, np.array([1, 2, 3, 4])).tolist() == [False, False, True, True]
    assert len(set(substring_dedup._listed(_strings(texts))["window"].to_pylist())) == 2


def _strings(texts):
    n = len(texts)
    columns = {name: np.arange(n) for name in ("doc_id", "version", "first")}
    return pa.table(columns | {"packed": pa.array([t.encode() for t in texts]), "words": pa.nulls(n, pa.int64())})


def test_empty_table(documents):
    assert substring_dedup.remove_repeats(documents([])).collect() == []


def test_strings_of_a_passage_in_most_documents_are_spread(documents, monkeypatch):
    monkeypatch.setattr(substring_dedup, "FREQUENT_STRINGS", 40)
    monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
    rng = random.Random(3)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = fresh(70)
    rows = [(i, " ".join(fresh(rng.randrange(40)) + passage[rng.randrange(5) :] + fresh(rng.randrange(40)))) for i in rng.sample(range(1000), 150)]
    docs = documents(rows)
    runs = substring_dedup._dealt_runs(substring_dedup._texts(docs))
    together = runs.groupBy("minimiser", "part").count().agg(F.max("count")).first()[0]
    assert together < 40 <= runs.groupBy("minimiser").count().agg(F.max("count")).first()[0]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(docs).collect()} == by_search(rows)
