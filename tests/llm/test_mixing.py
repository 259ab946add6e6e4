"""Targets, quotas and shards of a mix."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm import mixing


def test_targets_reshare_what_a_source_lacks():
    found = mixing.targets({"a": 10, "b": 100, "c": 100, None: 0}, {"a": 5, "b": 2, "c": 1, None: 2})
    assert found == pytest.approx({"a": 20, "b": 295 * 2 / 3, "c": 295 / 3, None: 0})
    assert mixing.targets({"a": 10, "b": 10}, {"a": 1, "b": 1}, share=3) == {"a": 20, "b": 20}
    assert mixing.targets({}, {}) == {}


def test_shards_share_out_every_quota():
    quotas = np.array([70, 0, 1, 12])
    dealt = [mixing._shard_blocks(quotas, 7, i, 3) for i in range(7)]
    assert sum(n for _, n in dealt).tolist() == quotas.tolist()
    assert {int(n.sum()) for _, n in dealt} <= {11, 12}
    for source, quota in enumerate(quotas):
        assert sorted(x for first, n in dealt for x in range(first[source], first[source] + n[source])) == list(range(quota))


def test_mix(documents, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 200)
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 9)
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 60), "en", rng.choice(["a", "b", "b", "b", "c", "c", None])) for i in range(900)]
    rows += [(1000, None, "en", "a"), (1001, " \n", "en", "b"), (1002, "only", "en", "d")]
    docs = documents(rows).withColumn("size", F.lit("x"))
    mix = mixing.Mix(docs)
    draws = mix.draws.collect()
    sizes, sources = {r[0]: len((r[1] or "").split()) for r in rows}, {r[0]: r[3] for r in rows}
    taken = Counter()
    for draw in draws:
        taken[sources[draw.doc_id]] += sizes[draw.doc_id]
    assert max(Counter(d.doc_id for d in draws).values()) <= 2
    assert all(abs(taken[s] - t) <= 60 for s, t in mix.targets.items())
    assert sum(mix.targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert len({d.shard for d in draws}) > 3
    assert sorted(map(str, mixing.Mix(docs).draws.collect())) == sorted(map(str, draws))
    out = mix.documents(docs)
    assert out.columns == docs.columns
    assert Counter(r.doc_id for r in out.collect()) == Counter(d.doc_id for d in draws)


def test_rows_that_repeat_an_id(documents):
    rows = [(i, "w " * 20, "en", "ab"[i % 2]) for i in range(100)]
    rows += [(1, "own text " * 5, "en", "b"), (1, "own text " * 5, "en", "a"), (7, "w " * 20, "en", "b"), (None, "no id", "en", "a"), (None, "no id", "en", None)]
    docs = documents(rows)
    mix = mixing.Mix(docs)
    given, taken = Counter((r[0], r[1], r[3]) for r in rows), Counter((r.doc_id, r.text, r.source) for r in mix.documents(docs).collect())
    assert set(taken) <= set(given) and all(n <= 2 * given[key] and n % given[key] == 0 for key, n in taken.items())
    assert sum(len(text.split()) * n for (_, text, _), n in taken.items()) == pytest.approx(sum(mix.targets.values()), abs=80)


def test_words_taken_of_each_document(documents, tmp_path):
    rows = [(i, "w " * (i % 30), "en", "abc"[i % 3]) for i in range(300)] + [(5, "w " * 9, "en", "a"), (5, "w " * 9, "en", "a"), (6, None, "en", None)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = mixing.mixed_documents(documents([]).sparkSession, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.size) for r in found) == sorted((r[0], len((r[1] or "").split())) for r in rows)
    assert all(r.taken in (0, r.size, 2 * r.size) and r.target <= 2 * r.source_size for r in found)
    for source in {r.source_size for r in found}:
        own = [r for r in found if r.source_size == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=40)


def test_empty_table(documents):
    mix = mixing.Mix(documents([]))
    assert mix.draws.collect() == [] and mix.documents(documents([])).collect() == []
