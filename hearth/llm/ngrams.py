"""Runs of consecutive words in many texts: their keys, sums by key, and which keys are frequent.

A key is a hash.  It only ever decides what is worth a closer look, so two runs that share a key cost
time but change no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.words import Words, mixed, run_hashes

#: Keys have so many bits; a table of frequent keys has one flag for each value of their upper bits.
KEY_BITS, FLAG_BITS = 40, 27
#: A table for few keys is smaller: half of it is left out as long as the rest has so many flags for each key.
FLAGS_A_KEY = 256
#: Keys that a task sorts and sums at once.
SUMMED = 1 << 22

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def run_keys(hashes: np.ndarray, length: int, seeds: np.ndarray | None = None) -> np.ndarray:
    """A key for each run of `length` words, by its first word; with seeds, runs of different seeds differ."""
    runs = run_hashes(hashes, length)
    return (mixed(runs if seeds is None else runs + seeds[: len(runs)]) >> np.uint64(64 - KEY_BITS)).astype(np.int64)


def summed(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """(key, n) from pairs of keys and counts, each key once for about SUMMED values given."""

    def total(waiting: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, n = (np.concatenate(x) for x in zip(*waiting))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
        return pa.record_batch([pa.array(keys[first]), pa.array(np.add.reduceat(n[order], first) if len(keys) else n)], ["key", "n"])

    waiting, size = [], 0
    for pair in found:
        waiting.append(pair)
        size += len(pair[0])
        if size >= SUMMED:
            yield total(waiting)
            waiting, size = [], 0
    if waiting:
        yield total(waiting)


def flags(keys: DataFrame) -> np.ndarray:
    """A table with the flags of all `key` in `keys`: 2 ** FLAG_BITS bits at most, however many they are."""
    places = keys.select(F.shiftright("key", KEY_BITS - FLAG_BITS).alias("place"))
    bits = F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))")
    rows = places.groupBy(F.shiftright("place", 6).alias("slot")).agg(bits.alias("bits")).toArrow()
    slot, bits = rows["slot"].to_numpy(), rows["bits"].to_numpy().view(np.uint64)
    size, known = 1 << (FLAG_BITS - 6), int(np.bitwise_count(bits).sum())
    while size > 1 and 32 * size >= FLAGS_A_KEY * known:
        size //= 2
    table = np.zeros(size, np.uint64)
    np.bitwise_or.at(table, slot & (size - 1), bits)
    return table


def flagged(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys >> (KEY_BITS - FLAG_BITS)) & (64 * len(table) - 1)
    return (table[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def levels(hashes: np.ndarray, end: np.ndarray, tables: list[np.ndarray], upto: int, seeds: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to `upto` words: whether one from each word on may be frequent, and its key.

    A run from word i on stays before word end[i].  The first table has the frequent words, the next those
    of two, and so on; a run that holds a shorter one which isn't frequent can't be frequent itself."""
    alive = np.ones(len(end) + 1, bool)
    for length in range(1, upto + 1):
        keys = run_keys(hashes, length, seeds)
        inside = alive[: len(keys)] & alive[1 : len(keys) + 1] & (np.arange(len(keys)) + length <= end[: len(keys)])
        if length <= len(tables):
            inside[inside] = flagged(tables[length - 1], keys[inside])
        alive = np.append(inside, False)
        yield inside, keys


def joined(chunk: Words, first: np.ndarray, last: np.ndarray, after: np.ndarray | None = None) -> pa.Array:
    """Strings of the words first to last - 1 of each pair, in lower case and with one byte between them:
    a space, or what `after` has for the word before it."""
    lengths = chunk.ends - chunk.starts + 1
    places = np.append(0, np.cumsum(lengths))
    source = np.arange(places[-1]) + np.repeat(chunk.starts - places[:-1], lengths)
    text = LOWER[np.append(chunk.data, np.uint8(0))[source]]
    text[places[1:] - 1] = 32 if after is None else after
    begin, size = places[first], places[last] - 1 - places[first]
    ends = np.append(0, np.cumsum(size))
    data = text[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
