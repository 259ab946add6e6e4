"""Finds collocations: phrases whose words stand together more often than their parts' counts suggest.

Texts are read by prefix-free parsing.  Certain pairs of words, chosen by their hash, end one chunk and
begin the next, so the same passage falls into the same chunks wherever it stands.  Every distinct chunk is
stored once with its frequency, and phrases are counted inside chunks, times that.  Neighbouring
chunks overlap by the words of such a pair; a phrase counts in the chunk where it begins before the overlap, and so
exactly once.

A phrase can only be frequent if the shorter phrases in it are.  So counts of hashes go from one length to the
next, and only phrases that may be frequent are then counted as text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearth.llm.ngrams import flags, joined, levels, summed
from hearth.llm.words import Words, mixed, run_hashes, words
from hearth.sources.tables import materialize

LONGEST, LEAST, TOP = 3, 10, 2000
#: Percent of a phrase's occurrences from which a longer one that contains it takes its place.
ABSORBED = 50
#: One pair of words in so many ends a chunk.
CHUNK_WORDS = 16
CHUNK_BYTES = 1 << 22

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[9, 32]] = True


def _piece_ends(chunk: Words) -> np.ndarray:
    """For each word, the place after the last word with no break or end of text in between."""
    if not len(chunk.starts):
        return chunk.starts
    piece = np.cumsum(_BREAK[chunk.data])[chunk.starts]
    cut = np.append(False, np.append(piece[1:] != piece[:-1], True))
    cut[chunk.bounds[1:]] = True
    cuts = np.flatnonzero(cut)
    return np.repeat(cuts, np.diff(cuts, prepend=0))


def _parse(longest: int):
    """(lang, chunk, last, n): the chunks of each batch with their frequency; a line feed stands for a
    break, and `last` marks a text's last chunk, which no other overlaps."""
    overlap = max(1, longest - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = batch["lang"].to_pylist(), Counter()
            for chunk in words(batch["text"], _BETWEEN):
                if not len(chunk.starts):
                    continue
                row = np.repeat(np.arange(len(chunk)), np.diff(chunk.bounds))
                trigger = np.flatnonzero(run_hashes(chunk.hashes(fold_case=True), overlap) % np.uint64(CHUNK_WORDS) == 0)
                trigger = trigger[trigger + overlap <= chunk.bounds[row[trigger] + 1]]
                begins = np.zeros(len(row), bool)
                begins[chunk.bounds[:-1][np.diff(chunk.bounds) > 0]] = begins[trigger] = True
                begin = np.flatnonzero(begins)
                following = np.append(begin[1:], chunk.bounds[-1])
                last = following == chunk.bounds[row[begin] + 1]
                after = np.where(_piece_ends(chunk) == np.arange(1, len(row) + 1), 10, 32).astype(np.uint8)
                strings = joined(chunk, begin, following + np.where(last, 0, overlap), after).to_pylist()
                found.update(zip((langs[chunk.first + i] for i in row[begin].tolist()), strings, last.tolist()))
            rows = list(found)
            for at in range(0, len(rows), 50_000):
                a, b, c = zip(*rows[at : at + 50_000])
                yield pa.record_batch([pa.array(a, pa.string()), pa.array(b, pa.string()), pa.array(c), pa.array([found[x] for x in rows[at : at + 50_000]], pa.int64())], ["lang", "chunk", "last", "n"])

    return run


def _found(batch: pa.RecordBatch, tables: list[np.ndarray], longest: int, upto: int) -> Iterator[tuple[Words, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """The words of a batch of chunks, the row of each, and for every length up to `upto` where phrases begin
    that the tables let pass, and their keys."""
    langs = batch["lang"].dictionary_encode()
    seeds = mixed(np.array([crc32(x.encode()) for x in langs.dictionary.to_pylist()], np.uint64))[langs.indices.to_numpy()]
    cut = _overlaps(batch, longest)
    for chunk in words(batch["chunk"], _BETWEEN, CHUNK_BYTES):
        row = np.repeat(np.arange(len(chunk)), np.diff(chunk.bounds))
        own = np.arange(len(row)) < (chunk.bounds[1:] - cut[chunk.first : chunk.first + len(chunk)])[row]
        row += chunk.first
        passed = levels(chunk.hashes(), _piece_ends(chunk), tables, upto, seeds[row])
        yield chunk, row, [(at, keys[at]) for inside, keys in passed for at in [np.flatnonzero(inside & own[: len(keys)])]]


def _overlaps(batch: pa.RecordBatch, longest: int) -> np.ndarray:
    """How many words at the end of each chunk also begin the next."""
    return np.where(batch["last"].to_numpy(zero_copy_only=False), 0, max(1, longest - 1))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, phrase, n): every phrase of up to `longest` words that occurs `least` times in its language, overlaps
    included.  Where phrase is NULL, n is the number of all words.

    docs has lang (NULL counts as 'und') and text (NULL is empty).  Phrases are in lower case (A-Z only), their words
    joined by a space; they don't cross punctuation or line breaks."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(_parse(longest), "lang string, chunk string, last boolean, n long")
    chunks = materialize(chunks.groupBy("lang", "chunk", "last").agg(F.sum("n").alias("n")), "chunks")
    # Each table is sent to the workers once, not again with every later one.
    share, tables = docs.sparkSession.sparkContext.broadcast, []
    for length in range(1, longest + 1):
        known = tuple(tables)

        def count(batches: Iterator[pa.RecordBatch], length: int = length, known=known) -> Iterator[pa.RecordBatch]:
            def each() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for batch in batches:
                    n = batch["n"].to_numpy()
                    for _, row, found in _found(batch, [table.value for table in known], longest, length):
                        at, keys = found[-1]
                        yield keys, n[row[at]]

            return summed(each())

        keys = chunks.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        tables.append(share(flags(keys.where(F.col("n") >= least))))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, langs = batch["n"].to_numpy(), batch["lang"].dictionary_encode()
            lang = langs.indices.to_numpy()
            total = np.zeros(len(langs.dictionary), np.int64)
            for chunk, row, found in _found(batch, [table.value for table in tables], longest, longest):
                for length, (at, _) in enumerate(found, 1):
                    phrases = joined(chunk, at, at + length).dictionary_encode()
                    # A phrase of two languages counts for each.
                    both = lang[row[at]] * np.int64(len(phrases.dictionary)) + phrases.indices.to_numpy()
                    both, place = np.unique(both, return_inverse=True)
                    sums = np.zeros(len(both), np.int64)
                    np.add.at(sums, place, n[row[at]])
                    of, phrase = np.divmod(both, max(1, len(phrases.dictionary)))
                    yield pa.record_batch([langs.dictionary.take(pa.array(of)), phrases.dictionary.take(pa.array(phrase)).cast(pa.string()), pa.array(sums)], ["lang", "phrase", "n"])
                own = np.diff(chunk.bounds) - _overlaps(batch, longest)[chunk.first : chunk.first + len(chunk)]
                np.add.at(total, lang[chunk.first : chunk.first + len(chunk)], n[chunk.first : chunk.first + len(chunk)] * own)
            yield pa.record_batch([langs.dictionary, pa.nulls(len(total), pa.string()), pa.array(total)], ["lang", "phrase", "n"])

    counts = chunks.mapInArrow(spell, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | F.col("phrase").isNull())


def collocations(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` collocations of each language among the phrases of `counts`, which is as frequent_phrases returns it.

    A phrase of two words or more that occurs a times is cut where 1000000 * a * a / (l * r) is least, l and r being how
    often its two parts occur; that number is its score.  It is left out if a longer phrase that contains it has
    at least ABSORBED percent of its occurrences.  Returns lang, rank, phrase, a, l, r, n (all words of the language) and score."""
    counts = materialize(counts.withColumn("words", F.split("phrase", " ", -1)), "phrases")
    known = counts.where("phrase IS NOT NULL")
    part = lambda first, length: F.array_join(F.slice("words", first, length), " ")
    size = F.size("words")
    longer = known.where(size > 1)
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size).alias("right"))
    side = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    # A count has up to 15 digits, so that 1000000 * a * a still fits the 38 of a decimal.
    score = F.expr("CAST(1000000 AS DECIMAL(7,0)) * (CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0))) DIV (CAST(l AS DECIMAL(15,0)) * CAST(r AS DECIMAL(15,0)))")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda first: F.array_join(F.slice("words", first, length), " "))))
    around = known.where(size > 2).select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = best.join(around, ["lang", "phrase"], "left").where(F.coalesce("around", F.lit(0)) * 100 < F.col("a") * ABSORBED)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words_of = counts.where("phrase IS NULL").select("lang", "n")
    return ranked.join(words_of, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of `documents`."""
    return collocations(frequent_phrases(spark.read.parquet(f"{folder}/documents.parquet")))
