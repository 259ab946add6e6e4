"""Toxic documents, and the sentences that make them so, by multiple-instance learning.

Labels say of whole documents whether they are toxic, not which sentence is.  A sentence's
score is the logistic of a sum of weights, for its words and for how they begin (in some
languages offensive words vary in their endings); a document's is the noisy-or of its sentences':
the chance that at least one offends.  Fitting that to the labels of documents leads the
weights to the offending sentences.  A sentence without any word that tells the classes apart takes no part, so that
a text isn't suspect for its length; labels without a visible reason are left to a chance that all
documents have alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hearth.llm.words import words
from hearth.sources.tables import materialize

#: Labelled documents that a model is fitted on at most.
SAMPLE = 10_000
#: Weights of a model; words share them by their hash.
SLOTS = 1 << 20
#: Bytes of a word's beginning that count as features besides the word.
BEGINNINGS = (4, 5)

_BYTES = np.arange(256)
_NO_LETTER = ~((_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8)))
_STOP = np.isin(_BYTES, np.frombuffer(b".!?\n", np.uint8))


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Callable[[int], str]]]:
    """For some rows after others: the slots of each word (one row per kind of feature), the
    sentence of each word, the row of each sentence, and a function that gives a sentence's text."""
    for chunk in words(column, _NO_LETTER):
        kinds = [chunk.hashes(True)]
        for length in BEGINNINGS:
            kinds.append(replace(chunk, ends=np.minimum(chunk.ends, chunk.starts + length)).hashes(True) + np.uint64(length))
        slots = (np.array(kinds) % np.uint64(SLOTS)).astype(np.int32)
        row = np.repeat(np.arange(len(chunk)), np.diff(chunk.bounds))
        stops = np.cumsum(_STOP[chunk.data])[chunk.starts] if len(row) else row
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (stops[1:] != stops[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row)) - 1 if len(first) else first
        spans = chunk.starts[first], chunk.ends[last]
        yield slots, np.cumsum(new) - 1, row[first] + chunk.first, lambda i, c=chunk, x=spans: c.data[x[0][i] : x[1][i]].tobytes().decode()


def fit(texts: pa.Array, toxic: np.ndarray, steps: int = 400, errors: float = 4.5, penalty: float = 1e-5) -> tuple[np.ndarray, float, float]:
    """Weights of the slots, the bias of sentences that have one, and that of every document, from whole texts with their labels.

    Only slots that tell the classes apart take part: in five documents at least, and more
    than `errors` standard errors from what chance would give.  Labels of one class only teach
    nothing: then every score is about 0."""
    slots, sentence, row, n = [], [], [], 0
    for s, own, rows, _ in _features(texts):
        slots.append(s)
        sentence.append(own + n)
        row.append(rows)
        n += len(rows)
    if not n or not 0 < toxic.sum() < len(toxic):
        return np.zeros(SLOTS, np.float32), -50.0, -50.0
    slots, sentence, row = np.concatenate(slots, axis=1), np.concatenate(sentence), np.concatenate(row)
    share, known = toxic.mean(), np.zeros(SLOTS, bool)
    for kind in slots:
        pairs = np.unique(row[sentence].astype(np.int64) * SLOTS + kind)
        count = np.bincount(pairs % SLOTS, minlength=SLOTS)
        bad = np.bincount(pairs % SLOTS, weights=toxic[pairs // SLOTS], minlength=SLOTS)
        known |= (count >= 5) & (np.abs(bad - count * share) > errors * np.sqrt(count * share * (1 - share) + 1e-9))
    used = known[slots]
    names, at = np.unique(slots[used], return_inverse=True)
    where = np.broadcast_to(sentence, slots.shape)[used]
    held, where = np.unique(where, return_inverse=True)
    weights, size = np.zeros(len(names) + 2), len(toxic)
    weights[-2:] = -8, -4
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = weights[-2] + np.bincount(where, weights=weights[at], minlength=len(held))
        safe = np.bincount(row[held], weights=np.logaddexp(0, z), minlength=size) + np.logaddexp(0, weights[-1])
        pull = np.where(toxic == 1, -1 / np.expm1(np.clip(safe, 1e-9, 500)), 1.0)
        slope = pull[row[held]] / (1 + np.exp(-np.maximum(z, -50)))
        biases = slope.sum(), pull.sum() / (1 + np.exp(-weights[-1]))
        gradient = np.append(np.bincount(at, weights=slope[where], minlength=len(names)), biases) / size
        gradient[:-2] += penalty * weights[:-2]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    table = np.zeros(SLOTS, np.float32)
    table[names] = weights[:-2]
    return table, float(weights[-2]), float(weights[-1])


def held_out(id_column: str = "doc_id") -> Column:
    """The fifth of all documents that no model learns from, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def fit_model(docs: DataFrame, labels: DataFrame) -> Row:
    """A model from the labelled documents that aren't held out, at most SAMPLE of them.

    docs has doc_id and text; labels has doc_id and toxic (0 or 1).  Rows with a NULL label or
    id are left out.  Which documents take part depends on their ids alone.  One task
    fits the model, as its input is bounded; the result holds only slots with a weight."""
    labelled = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    sample = materialize(labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE), "labelled-sample")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())])).combine_chunks()
        table, bias, chance = fit(pa.concat_arrays(rows["text"].chunks) if len(rows) else pa.array([], pa.string()), rows["toxic"].to_numpy())
        slots = np.flatnonzero(table)
        yield pa.RecordBatch.from_pydict({"slots": pa.array([slots], pa.list_(pa.int64())), "weights": pa.array([table[slots]], pa.list_(pa.float32())), "bias": pa.array([bias]), "chance": pa.array([chance])})

    # SAMPLE bounds the ids that are broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    return texts.repartition(1).mapInArrow(run, "slots array<long>, weights array<float>, bias double, chance double").first() or Row(slots=[], weights=[], bias=-50.0, chance=-50.0)


def _sentence_scores(batch: pa.RecordBatch, table: np.ndarray, bias: float) -> Iterator[tuple[np.ndarray, np.ndarray, Callable[[int], str]]]:
    for slots, sentence, row, text in _features(batch["text"]):
        if len(row):
            found = table[slots]
            told = np.bincount(sentence, weights=found.any(axis=0)) > 0
            yield row, np.where(told, bias + np.bincount(sentence, weights=found.sum(axis=0)), -np.inf), text


def _table(model: Row) -> np.ndarray:
    table = np.zeros(SLOTS, np.float32)
    table[np.array(model.slots, np.int64)] = model.weights
    return table


def score_documents(docs: DataFrame, model: Row) -> DataFrame:
    """(doc_id, score): how likely each whole text is toxic, 0 to 1.

    NULL, empty and wordless texts score as others without a suspicious word.  One row for each row given; columns other than
    doc_id and text are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in batches:
            total = np.full(batch.num_rows, np.logaddexp(0, model.chance))
            for row, z, _ in _sentence_scores(batch, table, model.bias):
                total += np.bincount(row, weights=np.logaddexp(0, z), minlength=len(total))
            yield pa.record_batch([batch["doc_id"], pa.array(-np.expm1(-total))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def offending_sentences(docs: DataFrame, model: Row, least: float = 0.5) -> DataFrame:
    """(doc_id, sentence, score) of every sentence that scores `least` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in batches:
            found = [(batch["doc_id"][int(row[i])].as_py(), text(i), float(p[i])) for row, z, text in _sentence_scores(batch, table, model.bias) for p in [1 / (1 + np.exp(-np.clip(z, -50, 50)))] for i in np.flatnonzero(p >= least)]
            ids, sentences, scores = zip(*found) if found else ((), (), ())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sentences, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "sentence", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, sentence string, score double")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the `documents` table by a model of its `labels`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score_documents(docs, fit_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
