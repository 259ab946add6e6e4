"""Removes passages that an earlier document already has, by super-k-mer partitioning.

A window is 50 consecutive words.  Its minimiser is the smallest hash of any 8 consecutive words in
it; equal windows have equal minimisers, and neighbouring windows mostly share theirs.  A run of
windows with one minimiser travels as one packed string to the bucket of that minimiser, where the
windows are sorted by a hash to find the smallest document that has each of them.  Where hashes
agree, the words themselves are compared.

Where several documents of a batch hold the same string, all but the smallest of them are settled
on the spot and only the smallest travels.  So a passage in a third of all documents reaches its
bucket about once a batch.

Strings at a passage's edges also hold words of their own document, so they all travel.  A minimiser
that a sample shows to be frequent therefore has no single bucket: its strings are spread over
all tasks, which list their windows by a 128-bit cryptographic hash, and the smallest document of
each is found by aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.words import SPACE, Words, run_hashes, text_bytes, words
from hearth.sources.tables import materialize

WINDOW_WORDS, MINIMISER_WORDS = 50, 8
#: Strings from which a minimiser is frequent, as estimated from one of so many documents.
FREQUENT_STRINGS, SAMPLED = 4096, 16
#: Parts over which the strings of a frequent minimiser are spread.
PARTS = 1 << 16


def _minimisers(hashes: np.ndarray) -> np.ndarray:
    """The minimiser of the window that starts at each word."""
    least, width, want = run_hashes(hashes, MINIMISER_WORDS), 1, WINDOW_WORDS - MINIMISER_WORDS + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    return least


def _packed(chunk: Words) -> tuple[bytes, np.ndarray]:
    """All words with one space after each, and where each word starts in that."""
    kept = ~SPACE[chunk.data]
    data = np.append(chunk.data, np.uint8(32))
    data[chunk.ends] = 32
    kept = np.append(kept, False)
    kept[chunk.ends] = True
    # Texts that touch: the last word of one and the first of the next have no byte between them.
    starts = np.append(0, np.cumsum(chunk.ends - chunk.starts + 1))
    if np.any(chunk.ends[:-1] == chunk.starts[1:]):
        return b"".join(chunk.data[a:b].tobytes() + b" " for a, b in zip(chunk.starts, chunk.ends)), starts
    return data[kept].tobytes(), starts


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, version, first, minimiser, packed) of each run of windows; the strings of settled ones are NULL,
    and theirs alone have `words`, the number of words to remove from `first` on."""
    for batch in batches:
        ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
        for chunk in words(batch["text"]):
            least = _minimisers(chunk.hashes())
            row = np.repeat(np.arange(len(chunk)), np.diff(chunk.bounds))
            at = np.arange(len(least))
            at = at[at + WINDOW_WORDS <= chunk.bounds[row[: len(least)] + 1]] if len(least) else at
            if not len(at):
                continue
            new = np.ones(len(at), bool)
            new[1:] = (least[at[1:]] != least[at[:-1]]) | (row[at[1:]] != row[at[:-1]])
            first = np.flatnonzero(new)
            last = at[np.append(first[1:], len(at)) - 1] + WINDOW_WORDS
            first = at[first]
            text, starts = _packed(chunk)
            strings = [text[a:b] for a, b in zip(starts[first].tolist(), (starts[last] - 1).tolist())]
            owner = ids[chunk.first + row[first]]
            smallest: dict[bytes, int] = {}
            for string, doc in zip(strings, owner.tolist()):
                if smallest.setdefault(string, doc) > doc:
                    smallest[string] = doc
            settled = np.fromiter((smallest[s] < d for s, d in zip(strings, owner.tolist())), bool, len(strings))
            yield pa.record_batch(
                [
                    pa.array(owner),
                    pa.array(versions[chunk.first + row[first]]),
                    pa.array(first - chunk.bounds[row[first]]),
                    pa.array(least[first].view(np.int64)),
                    pa.array(strings, pa.binary(), mask=settled),
                    pa.array(last - first, mask=~settled),
                ],
                ["doc_id", "version", "first", "minimiser", "packed", "words"],
            )


@dataclass
class _Windows:
    """The windows of many strings, in order: the hash of each, the row of its string, its place in
    that, and the bytes of `text` from start to end, which are its words."""

    text: bytes
    hashes: np.ndarray
    row: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def words(self, first: int, last: int) -> bytes:
        """The words of consecutive windows of one string."""
        return self.text[self.start[first] : self.end[last]]


def _windows(rows: pa.Table) -> _Windows:
    column = rows["packed"].combine_chunks()
    column = (column.chunk(0) if isinstance(column, pa.ChunkedArray) else column).cast(pa.string())
    data, bounds = text_bytes(column)
    parts = []
    for chunk in words(column):
        runs = run_hashes(chunk.hashes(), WINDOW_WORDS)
        own = np.repeat(np.arange(len(chunk)), np.diff(chunk.bounds))[: len(runs)]
        at = np.flatnonzero(np.arange(len(runs)) + WINDOW_WORDS <= chunk.bounds[own + 1])
        begin = bounds[chunk.first]
        parts.append((runs[at], own[at] + chunk.first, at - chunk.bounds[own[at]], chunk.starts[at] + begin, chunk.ends[at + WINDOW_WORDS - 1] + begin))
    return _Windows(data.tobytes(), *map(np.concatenate, zip(*parts)))


def _seen_before(windows: _Windows, owner: np.ndarray) -> np.ndarray:
    """Whether a smaller owner has the same window.  Windows of one minimiser come by owner."""
    order = np.argsort(windows.hashes, kind="stable")
    group = np.flatnonzero(np.append(True, windows.hashes[order][1:] != windows.hashes[order][:-1]))
    model = np.empty(len(order), np.int64)
    model[order] = np.repeat(order[group], np.diff(np.append(group, len(order))))
    again = owner[model] < owner
    # Neighbouring windows whose models are neighbours too are compared as one stretch of words.
    at = np.flatnonzero(model != np.arange(len(model)))
    to = model[at]
    new = np.append(True, (np.diff(at) != 1) | (np.diff(to) != 1) | (np.diff(windows.row[at]) != 0) | (np.diff(windows.row[to]) != 0))[: len(at)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    unlike = [windows.hashes[at[a : b + 1]] for a, b in zip(first, last) if windows.words(at[a], at[b]) != windows.words(to[a], to[b])]
    if unlike:
        # Different words share a hash: all windows with such hashes are told apart by their words.
        doubtful = np.flatnonzero(np.isin(windows.hashes, np.concatenate(unlike)))
        least: dict[bytes, int] = {}
        for i in doubtful:
            least[windows.words(i, i)] = min(owner[i], least.get(windows.words(i, i), owner[i]))
        again[doubtful] = [least[windows.words(i, i)] < owner[i] for i in doubtful]
    return again


def _repeats(rows: pa.Table) -> pa.Table:
    """The stretches of each string whose windows a smaller document has too, with those already settled."""
    settled = rows.filter(pc.is_null(rows["packed"])).select(["doc_id", "version", "first", "words"])
    rows = rows.filter(pc.is_valid(rows["packed"]))
    if not len(rows):
        return settled
    ids, versions, first = (rows[name].to_numpy() for name in ("doc_id", "version", "first"))
    windows = _windows(rows)
    again = _seen_before(windows, ids[windows.row])
    row, place = windows.row[again], windows.place[again]
    new = np.append(True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1))[: len(row)]
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(row))[: len(start)] - 1
    own = row[start]
    again = pa.table({"doc_id": ids[own], "version": versions[own], "first": first[own] + place[start], "words": place[end] - place[start] + WINDOW_WORDS})
    return pa.concat_tables([settled, again])


def _listed(rows: pa.Table) -> pa.Table:
    """Stretches already settled, and each window of the other strings with its hash."""
    settled = rows.filter(pc.is_null(rows["packed"])).select(["doc_id", "version", "first", "words"])
    rows = rows.filter(pc.is_valid(rows["packed"]))
    if not len(rows):
        return settled
    windows = _windows(rows)
    ids, versions, first = (rows[name].to_numpy()[windows.row] for name in ("doc_id", "version", "first"))
    hashes = pa.array([blake2b(windows.words(i, i), digest_size=16).digest() for i in range(len(windows.row))], pa.binary())
    listed = {"doc_id": ids, "version": versions, "first": first + windows.place, "words": np.full(len(ids), WINDOW_WORDS), "window": hashes}
    return pa.concat_tables([settled, pa.table(listed)], promote_options="default")


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings come ordered by minimiser; a minimiser's last rows wait for the next batch.  Those of
    frequent minimisers don't wait: their windows are listed, to be compared across tasks."""
    waiting: list[pa.RecordBatch] = []

    def out(found: pa.Table) -> list[pa.RecordBatch]:
        if "window" not in found.column_names:
            found = found.append_column("window", pa.nulls(len(found), pa.binary()))
        return found.to_batches(100_000)

    for batch in batches:
        spread = pc.greater(batch["part"], 0)
        for at in range(0, batch.num_rows, 1000):
            rows = pa.Table.from_batches([batch.slice(at, 1000)]).filter(spread.slice(at, 1000))
            if len(rows):
                yield from out(_listed(rows))
        batch = batch.filter(pc.invert(spread))
        if not batch.num_rows:
            continue
        keys = batch["minimiser"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (waiting and waiting[-1]["minimiser"][-1].as_py() != keys[-1]):
            yield from out(_repeats(pa.Table.from_batches([*waiting, batch.slice(0, cut)])))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield from out(_repeats(pa.Table.from_batches(waiting)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, removed, texts = [], [], []
        for chunk in words(batch["text"]):
            text, starts = _packed(chunk)
            for i in range(len(chunk)):
                a, b = int(chunk.bounds[i]), int(chunk.bounds[i + 1])
                n_words.append(b - a)
                spans = batch["spans"][chunk.first + i].as_py()
                if not spans:
                    removed.append(0)
                    texts.append(text[starts[a] : max(starts[a], starts[b] - 1)])
                    continue
                depth = np.zeros(b - a + 1, np.int64)
                np.add.at(depth, [s["first"] for s in spans], 1)
                np.add.at(depth, [s["first"] + s["words"] for s in spans], -1)
                kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0) + a
                removed.append(b - a - len(kept))
                edges = np.flatnonzero(np.append(True, kept[1:] != kept[:-1] + 1))[: len(kept)]
                texts.append(b"".join(text[starts[kept[s]] : starts[kept[e - 1] + 1]] for s, e in zip(edges, np.append(edges[1:], len(kept))))[:-1])
        yield pa.record_batch([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def _texts(docs: DataFrame) -> DataFrame:
    """Rows are known by their id and a hash of their text, as ids may repeat."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")


def _find_runs(texts: DataFrame) -> DataFrame:
    return texts.where("doc_id IS NOT NULL").mapInArrow(_runs, "doc_id long, version long, first long, minimiser long, packed binary, words long")


def _dealt_runs(texts: DataFrame) -> DataFrame:
    """All runs with `part`: 0, or for those of very many strings' minimisers a number that spreads them.

    Which minimisers a sample finds frequent decides only where their windows are compared.  They are stored,
    so that the planner knows whether all tasks can have them."""
    sample = _find_runs(texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)).groupBy("minimiser").agg(F.count("*").alias("strings"))
    frequent = materialize(sample.where(F.col("strings") * SAMPLED >= FREQUENT_STRINGS), "frequent-minimisers")
    spread = F.pmod(F.xxhash64("doc_id", "first"), F.lit(PARTS)) + 1
    return _find_runs(texts).join(frequent, "minimiser", "left").withColumn("part", F.when(F.col("strings").isNull(), 0).otherwise(spread)).drop("strings")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, version, first, words): stretches of words, counted from 0, in which every window of 50
    words also starts in a document with a smaller id.  Stretches may overlap.  `version` is
    xxhash64(text), which tells rows apart that share an id."""
    runs = _dealt_runs(_texts(docs)).repartition("minimiser", "part").sortWithinPartitions("minimiser", "doc_id")
    found = materialize(runs.mapInArrow(_sort_buckets, "doc_id long, version long, first long, words long, window binary"), "windows")
    windows = found.where("window IS NOT NULL")
    least = windows.groupBy("window").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    # Stored, so that the join can split a window that very many documents have.
    least = materialize(least.where("most > least").select("window", "least"), "least")
    again = windows.join(least, "window").where("doc_id > least")
    stretch = ["doc_id", "version", "first", "words"]
    return found.where("window IS NULL").select(stretch).union(again.select(stretch))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every passage of 50 words or more that also stands in a document with a smaller id.

    Returns doc_id, n_words, n_removed and text (the words left, with one space between them),
    one row for each row of `docs`, whose other columns are ignored.  All windows are judged
    on the texts as given.  NULL and blank texts have no words.  Repeats within a document, and
    in rows that repeat its id, stay; rows that share an id are each cut by their own text.  Rows
    without an id stay whole and make no other row lose words."""
    passages = materialize(repeated_passages(docs), "passages")
    spans = passages.groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "words")).alias("spans"))
    return _texts(docs).join(spans, ["doc_id", "version"], "left").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each row of `documents` repeats earlier ones, and a hash of what is left."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
