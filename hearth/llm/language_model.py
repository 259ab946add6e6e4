"""Scores texts by a word n-gram model whose counts lie in log-frequency Bloom filters.

A filter holds a count as its logarithm: an n-gram seen often is stored at level 1, 2, and so on up to its own.  A
probability comes from asking for one level after another until one is missing.

Every n-gram of up to ORDER words is counted, those seen once too.  The model of a small corpus is one filter that all
workers hold.  A larger one is cut into slices by key, each with a filter of its own, so that no worker holds more than
one of them.  Then texts are dealt into blocks; each block sends its distinct n-grams to their slices, and their levels
come back in the same order.

Words that are frequent for their length travel along with exact counts, which together take
FREQUENT_BYTES at most.  The counts of all other words are joined to the texts that have them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.llm.ngrams import KEY_BITS, SUMMED, joined, run_keys
from hearth.llm.words import Words, mixed, words
from hearth.sources.tables import materialize

ORDER = 3
#: The n-grams of so many training tokens are held in one filter.
WHOLE = 1 << 20
#: N-grams that a slice is made of, or asked for, at once; and the text of a block.
SLICE, BLOCK_BYTES = 1 << 23, 1 << 23
FREQUENT_BYTES = 1 << 26
#: Each level stands for BASE times the count of the one below, and has so many flags for an n-gram.
BASE, FLAGS = 1.5, 6
#: What a longer n-gram's estimate may count for, beside the shorter one's.
WEIGHTS = (0.0, 0.03, 0.1, 0.25, 0.5)
#: One training document in so many is not counted but used to choose between the weights.
TUNING = 10
CHUNK_BYTES = 1 << 20
#: The end of a text is a token, written as the empty word.
END = np.uint64(0x5851F42D4C957F2D)


def _spelled(chunk: Words) -> pa.Array:
    at = np.arange(len(chunk.starts))
    return joined(chunk, at, at + 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ends = 0
    for batch in batches:
        ends += batch.num_rows
        for chunk in words(batch["text"], chunk_bytes=CHUNK_BYTES):
            found = _spelled(chunk).value_counts()
            yield pa.record_batch([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])
    yield pa.record_batch([pa.array([""] if ends else [], pa.string()), pa.array([ends] if ends else [], pa.int64())], ["word", "n"])


def _run_ends(chunk: Words) -> list[np.ndarray]:
    """For each length up to ORDER, the tokens that n-grams of the texts end with.  A text's end is its last token."""
    sizes = np.diff(chunk.bounds) + 1
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return [np.flatnonzero(place >= length - 1) for length in range(1, ORDER + 1)]


def _keys(chunk: Words) -> np.ndarray:
    """Keys of the same n-grams."""
    hashes = np.insert(chunk.hashes(fold_case=True), chunk.bounds[1:], END)
    return np.concatenate([run_keys(hashes, length)[ends - length + 1] for length, ends in enumerate(_run_ends(chunk), 1)])


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, n), each key once for about SUMMED n-grams and in ascending order."""

    def total(waiting: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(waiting))
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return pa.record_batch([pa.array(keys[first]), pa.array(np.diff(first, append=len(keys)))], ["key", "n"])

    waiting, size = [], 0
    for batch in batches:
        for chunk in words(batch["text"], chunk_bytes=CHUNK_BYTES):
            # Every text has its end, so there are keys.
            waiting.append(_keys(chunk))
            size += len(waiting[-1])
            if size >= SUMMED:
                yield total(waiting)
                waiting, size = [], 0
    if waiting:
        yield total(waiting)


@dataclass
class Filter:
    """Counts of n-grams from `least` on, by key."""

    bits: np.ndarray
    least: float

    @classmethod
    def of(cls, keys: np.ndarray, n: np.ndarray, least: float) -> Filter:
        top = np.floor(np.log(np.maximum(n / least, 1.0)) / log(BASE)).astype(np.int64) + 1
        flags = np.zeros(8 * (int(top.sum() * FLAGS / log(2)) // 8 + 1), bool)
        for level in range(1, int(top.max(initial=0)) + 1):
            for at in _places(keys[top >= level], level, len(flags)):
                flags[at] = True
        return cls(np.packbits(flags, bitorder="little"), least)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each n-gram, 0 if it isn't in the filter."""
        levels, asked = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        level = 0
        while len(asked):
            level += 1
            found = np.ones(len(asked), np.uint8)
            for at in _places(keys[asked], level, 8 * len(self.bits)):
                found &= self.bits[at >> 3] >> (at & 7).astype(np.uint8)
            asked = asked[found.astype(bool)]
            levels[asked] = level
        return levels

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """About how often each n-gram was seen, 0 if it isn't in the filter."""
        known, place = np.unique(keys, return_inverse=True)
        return sizes(self.least)[self.levels(known)][place]


def sizes(least: float) -> np.ndarray:
    """The count that each level stands for: the middle of the whole numbers it may be."""
    bounds = np.ceil(least * BASE ** np.arange(100))
    return np.append(0.0, np.sqrt(bounds[:-1] * (bounds[1:] - 1)))


def _places(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The flags of each key at a level, one after another; size is below 2 ** 32."""
    spread = mixed(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    # Both halves of a hash make all of its places.
    place, step = spread.astype(np.uint32), (spread >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    for _ in range(FLAGS):
        yield (place.astype(np.uint64) * np.uint64(size) >> np.uint64(32)).view(np.int64)
        place += step


def build_filter(grams: DataFrame, least: float) -> Filter:
    """One filter of the n-grams in `grams` (key, n), all of which have `least` occurrences or more.

    For tables that one worker can hold; see `build_slices` for others."""
    rows = grams.select("key", "n").toArrow()
    return Filter.of(rows["key"].to_numpy(), rows["n"].to_numpy(), least)


def _packed(values: np.ndarray) -> bytes:
    """32-bit numbers by the place of their bytes, as the upper bytes of small ones compress well."""
    return values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0] for x in column]


def _unpacked_keys(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.cumsum(steps, dtype=np.uint32) for steps in _unpacked(column)]


@dataclass
class Slices:
    """How keys are dealt: by their upper bits to 2 ** `upper` slices, in which the next `lower` bits, at most 32, tell them apart."""

    upper: int
    lower: int

    @classmethod
    def of(cls, runs: int) -> Slices:
        """For so many n-grams.  Keys have as many bits as make it unlikely, at under 1 in 100, that a new one is taken for a known one."""
        upper = max(8, (runs // SLICE).bit_length())
        return cls(upper, min(KEY_BITS, runs.bit_length() + 7) - upper)

    def cut(self, keys: np.ndarray) -> np.ndarray:
        return keys >> (KEY_BITS - self.upper - self.lower)

    def deal(self, keys: np.ndarray) -> tuple[np.ndarray, list[slice], pa.Array]:
        """The slices that have any of the sorted keys, which cut() returned; where those of each are; and the steps from key to key."""
        bounds = np.searchsorted(keys, np.arange((1 << self.upper) + 1) << self.lower)
        used = np.flatnonzero(np.diff(bounds))
        steps = np.diff(keys, prepend=0)
        steps[bounds[used]] = keys[bounds[used]] & ((1 << self.lower) - 1)
        parts = [slice(*x) for x in zip(bounds[used].tolist(), bounds[used + 1].tolist())]
        return used, parts, pa.array([_packed(steps[x]) for x in parts], pa.binary())


def build_slices(texts: DataFrame, slices: Slices) -> DataFrame:
    """(slice, bits): filters of all n-grams of `texts` (text)."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _count_runs(batches):
            n = batch["n"].to_numpy()
            used, parts, keys = slices.deal(slices.cut(batch["key"].to_numpy()))
            yield pa.record_batch([pa.array(used), keys, pa.array([_packed(n[x]) for x in parts], pa.binary())], ["slice", "keys", "n"])

    def build(rows: pa.Table) -> pa.Table:
        keys, n = np.concatenate(_unpacked_keys(rows["keys"])), np.concatenate(_unpacked(rows["n"]))
        # Both have 32 bits, so they are sorted as one number.
        both = np.sort(keys.astype(np.uint64) << np.uint64(32) | n)
        keys, n = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        own = Filter.of(keys[first], np.add.reduceat(n, first), 1.0)
        return pa.table({"slice": rows["slice"][:1], "bits": pa.array([own.bits.tobytes()], pa.binary())})

    dealt = texts.select("text").mapInArrow(deal, "slice long, keys binary, n binary")
    return materialize(dealt.groupBy("slice").applyInArrow(build, "slice long, bits binary"), "slices")


@dataclass
class Model:
    """vocabulary: word and n of all training tokens, of which there are `tokens` in `words` kinds.
    frequent and counts are the most frequent of them; weights are those of pairs and of longer n-grams.
    N-grams are in `filter` or, if there are too many for one, in the table `slices` of filters for keys as `dealt`."""

    vocabulary: DataFrame | None
    tokens: int
    words: int
    frequent: pa.Array
    counts: np.ndarray
    filter: Filter | None
    slices: DataFrame | None = None
    dealt: Slices | None = None
    weights: tuple[float, ...] = (0.0,) * (ORDER - 1)

    def base(self, n):
        """The share of a word that was seen n times, a number, array or column."""
        return (n + 0.5) / (self.tokens + 0.5 * (self.words + 1))

    def estimates(self, chunk: Words, seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Of each token of the texts, ends included: its row, its exact count (-1 if it isn't a frequent word), and for
        each length from 2 on whether its context is known and what share of that it follows.

        seen: how often each n-gram was seen, in the order of `_keys`; if not given, the filter is asked."""
        place = pc.index_in(_spelled(chunk), value_set=self.frequent).fill_null(len(self.counts)).to_numpy()
        end = pc.index_in(pa.array([""], pa.large_string()), value_set=self.frequent)[0].as_py()
        exact = np.append(self.counts, -1)[np.insert(place, chunk.bounds[1:], len(self.counts) if end is None else end)]
        if seen is None:
            seen = self.filter.counts(_keys(chunk))
        before, shares = np.zeros(0), []
        for length, at in enumerate(_run_ends(chunk), 1):
            own = np.zeros(len(exact))
            own[at], seen = seen[: len(at)], seen[len(at) :]
            if length == 1:
                before = np.where(exact >= 0, exact, own)
                continue
            context = np.zeros(len(exact))
            context[at] = before[at - 1]
            shares.append((context > 0, np.minimum(1.0, own / np.maximum(context, 1e-9))))
            before = own
        return np.repeat(np.arange(len(chunk)), np.diff(chunk.bounds) + 1), exact, shares


def mix(shares: list[tuple[np.ndarray, np.ndarray]], weights: tuple[float, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers a and b with which a token of share p in all text has the probability a + b * p here."""
    above, rest = np.zeros(len(shares[0][0])), np.ones(len(shares[0][0]))
    for (known, share), weight in zip(shares, weights):
        own = np.where(known, weight, 0.0)
        above, rest = own * share + (1 - own) * above, (1 - own) * rest
    return above, rest


def train(docs: DataFrame) -> Model:
    """A model of all texts in `docs` (doc_id, text)."""
    vocabulary = docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = materialize(vocabulary, "vocabulary")
    tokens, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words that pass have less than FREQUENT_BYTES together, as `tokens` is the sum of all n.
    frequent = vocabulary.where(F.col("n").cast("double") * FREQUENT_BYTES >= (F.octet_length("word") + 16.0) * tokens).toArrow().combine_chunks()
    model = Model(vocabulary, tokens, kinds, pa.array(frequent["word"].to_pylist(), pa.large_string()), frequent["n"].to_numpy(), None)
    counted = docs.where(~_tuning()).select("text")
    if tokens <= WHOLE:
        model.filter = build_filter(counted.mapInArrow(_count_runs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), 1.0)
    else:
        model.dealt = Slices.of(ORDER * tokens)
        model.slices = build_slices(counted, model.dealt)
    model.weights = _fit_weights(docs.where(_tuning()), model)
    return model


def _tuning() -> Column:
    return F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(TUNING)) == 0, F.lit(False))


def _fit_weights(docs: DataFrame, model: Model) -> tuple[float, ...]:
    """The weights under which documents that no n-gram was counted in are likeliest."""
    choices = np.stack([x.ravel() for x in np.meshgrid(*[WEIGHTS] * (ORDER - 1), indexing="ij")], axis=1)

    def total(model: Model, batch: pa.RecordBatch, chunk: Words, seen: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        _, exact, shares = model.estimates(chunk, seen)
        base = model.base(np.maximum(exact, 0))
        sums = []
        for weights in choices.tolist():
            above, rest = mix(shares, weights)
            sums.append(np.log(above + rest * base).sum())
        yield pa.record_batch([pa.array(np.arange(len(choices))), pa.array(sums, pa.float64())], ["choice", "total"])

    found = _with_counts(docs.select("text"), model, total, T.StructType.fromDDL("choice long, total double"))
    rows = found.groupBy("choice").agg(F.sum("total").alias("total")).collect()
    return tuple(choices[min(rows, key=lambda r: (-r.total, r.choice)).choice].tolist()) if rows else model.weights


def _local(model: Model) -> Model:
    """What workers need of a model: all but its tables."""
    return Model(None, model.tokens, model.words, model.frequent, model.counts, model.filter, weights=model.weights)


def _with_counts(texts: DataFrame, model: Model, step: Callable[..., Iterator[pa.RecordBatch]], schema: T.StructType) -> DataFrame:
    """The rows that `step` makes of all `texts`.  It gets the model without its tables, a batch of rows, the words of some of them,
    and how often their n-grams were seen, as Model.estimates takes it."""
    shared = texts.sparkSession.sparkContext.broadcast(_local(model))
    if model.filter is not None:

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in words(batch["text"], chunk_bytes=CHUNK_BYTES):
                    yield from step(shared.value, batch, chunk, None)

        return texts.mapInArrow(run, schema)
    slices, names = model.dealt, [f.name for f in schema]
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    # A slice that is asked for more than it was made of is copied, and each copy answers some of the blocks.
    copies = size // (SLICE << slices.upper) + 1
    content = [c for c in texts.columns if c != "row"]
    texts = texts.withColumn("block", F.pmod(F.xxhash64(*content), F.lit(blocks)))

    def ask(rows: pa.Table) -> pa.Table:
        keys = [slices.cut(_keys(chunk)) for chunk in words(rows["text"].combine_chunks(), chunk_bytes=CHUNK_BYTES)]
        keys = np.sort(np.concatenate(keys))
        used, _, keys = slices.deal(keys[np.append(True, keys[1:] != keys[:-1])])
        block = np.full(len(used), rows["block"][0].as_py())
        return pa.table({"slice": used, "copy": block % copies, "block": block, "keys": keys})

    def answer(asked: pa.Table, filters: pa.Table) -> pa.Table:
        keys = _unpacked_keys(asked["keys"])
        ends = np.cumsum([0, *map(len, keys)])
        levels = np.zeros(ends[-1], np.uint8)
        if len(keys) and filters.num_rows:
            levels = Filter(np.frombuffer(filters["bits"][0].as_buffer(), np.uint8), 1.0).levels(np.concatenate(keys))
        return pa.table({"slice": asked["slice"], "block": asked["block"], "levels": pa.array([levels[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    def finish(rows: pa.Table, answers: pa.Table) -> pa.Table:
        (batch,) = rows.combine_chunks().to_batches()
        chunks = list(words(batch["text"], chunk_bytes=CHUNK_BYTES))
        keys = [slices.cut(_keys(chunk)) for chunk in chunks]
        levels = np.frombuffer(b"".join(answers.sort_by("slice")["levels"].to_pylist()), np.uint8)
        # The order of a block's distinct keys doesn't depend on that of its rows.
        order = np.argsort(every := np.concatenate(keys))
        every = every[order]
        seen = np.empty(len(every), np.uint8)
        seen[order] = levels[np.cumsum(np.append(False, every[1:] != every[:-1]))]
        found, ends = [], np.cumsum([0, *map(len, keys)])
        for i, chunk in enumerate(chunks):
            found += step(shared.value, batch, chunk, sizes(1.0)[seen[ends[i] : ends[i + 1]]])
        return pa.Table.from_batches(found).select(names)

    filters = model.slices.withColumn("copy", F.explode(F.expr(f"sequence(0L, {copies - 1}L)")))
    asked = texts.groupBy("block").applyInArrow(ask, "slice long, copy long, block long, keys binary")
    answers = asked.groupBy("slice", "copy").cogroup(filters.groupBy("slice", "copy")).applyInArrow(answer, "slice long, block long, levels binary")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)


def _score(model: Model, batch: pa.RecordBatch, chunk: Words, seen: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """For each text one row without a word, which sums up its frequent tokens, and a row for each other token,
    whose share is still to be joined: with a share of p it has the probability above + rest * p."""
    row, exact, shares = model.estimates(chunk, seen)
    above, rest = mix(shares, model.weights)
    known, base = exact >= 0, model.base(np.maximum(exact, 0))
    own = batch.slice(chunk.first, len(chunk))
    sums = {"n_known": np.bincount(row[known], minlength=len(chunk))}
    for name, value in (("base_score", base), ("score", above + rest * base)):
        sums[name] = np.bincount(row[known], np.log10(value[known]), len(chunk))
    yield _batch({"row": own["row"], "given": own["given"], "n": np.bincount(row, minlength=len(chunk)), **sums}, batch["given"].type)
    # Token i of a row r is word i - r, as r ends stand before it; a text's last token is its end.
    at = np.flatnonzero(~known)
    is_end = np.append(row[1:] != row[:-1], True)[at]
    at, ends = at[~is_end], at[is_end]
    word = pa.concat_arrays([joined(chunk, at - row[at], at - row[at] + 1).cast(pa.string()), pa.array([""] * len(ends), pa.string())])
    at = np.append(at, ends)
    others = pa.table([row[at], word, above[at], rest[at]], ["at", "word", "above", "rest"])
    others = others.group_by(others.column_names).aggregate([([], "count_all")]).combine_chunks()
    others = {name: others[name].combine_chunks() for name in others.column_names}
    yield _batch({"row": own["row"].take(others.pop("at")), "times": others.pop("count_all"), **others}, batch["given"].type)


def _batch(columns: dict, given: pa.DataType) -> pa.RecordBatch:
    """A batch with all columns of _score, NULL where they aren't given."""
    types = {"row": pa.int64(), "given": given, "n": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64(), "word": pa.string(), "above": pa.float64(), "rest": pa.float64(), "times": pa.int64()}
    rows = len(columns["row"])
    return pa.record_batch([columns[c] if isinstance(columns.get(c), pa.Array) else pa.array(columns[c], t) if c in columns else pa.nulls(rows, t) for c, t in types.items()], list(types))


def score_documents(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The log10 probability of every whole text.

    docs has text and the columns named in `keep`, which come first in the result; others are ignored.  Beside them
    are n_tokens (words and the end), n_known (those seen in training), base_score (each token by its share
    in all text) and score (by the model).  NULL and blank texts have one token, their end.
    Rows that repeat are scored singly.  Without training text all tokens have a share of 1."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("given"), "text")
    numbers = T.StructType.fromDDL("n long, n_known long, base_score double, score double, word string, above double, rest double, times long")
    schema = T.StructType([*[T.StructField(f.name, f.dataType) for f in texts.select("row", "given").schema], *numbers])
    # Stored, as row numbers must not change between the two uses.
    parts = materialize(_with_counts(texts, model, _score, schema), "parts")
    others = parts.where("word IS NOT NULL").select("row", "word", "above", "rest", "times").join(model.vocabulary, "word", "left")
    base = model.base(F.coalesce("n", F.lit(0)))
    others = others.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(base)).alias("more_base"),
        F.sum(F.col("times") * F.log10(F.col("above") + F.col("rest") * base)).alias("more"),
    )
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    whole = parts.where("word IS NULL").join(others, "row", "left")
    return whole.select("given.*", F.col("n").alias("n_tokens"), plus("n_known", "more_known"), plus("base_score", "more_base"), plus("score", "more"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all rows of `documents` by a model of four fifths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train(docs.where(~F.col("held_out")))
    found = score_documents(docs, model, keep=("doc_id", "held_out"))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
