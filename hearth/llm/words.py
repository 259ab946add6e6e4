"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of characters other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  All functions work on an Arrow column about a
megabyte at a time, so memory doesn't grow with the size of a batch; one text is never
cut, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _LETTER.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
_ODD = np.uint64(0xD1342543DE82EF95)
_POWERS = np.cumprod(np.full(1 << 16, _ODD))
_INVERSE = np.cumprod(np.full(1 << 16, np.uint64(pow(int(_ODD), -1, 1 << 64))))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of the rows `first` to `first + len(self)` of a column.

    Row i of them has the words bounds[i] to bounds[i + 1]; starts and ends are byte
    positions in data, which holds the bytes of all these rows, row i's from texts[i] on."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes; with fold_case, A-Z count as a-z."""
        table, out = _FOLDED if fold_case else _LETTER, np.empty(len(self.starts), np.uint64)
        at, size = 0, len(_POWERS)
        while at < len(out):
            # As many words as fit the table of powers; a longer single word goes alone.
            start = int(self.starts[at])
            to = max(at + 1, int(np.searchsorted(self.ends, start + size, "right")))
            end = int(self.ends[to - 1])
            if end - start > size:
                out[at] = _long_hash(table[self.data[start:end]])
            else:
                sums = np.zeros(end - start + 1, np.uint64)
                np.cumsum(table[self.data[start:end]] * _POWERS[: end - start], out=sums[1:])
                a, b = self.starts[at:to] - start, self.ends[at:to] - start
                out[at:to] = (sums[b] - sums[a]) * _INVERSE[a]
            at = to
        return mixed(out)


def _long_hash(codes: np.ndarray) -> np.uint64:
    total, scale = np.uint64(0), np.uint64(1)
    with np.errstate(over="ignore"):
        for at in range(0, len(codes), len(_POWERS)):
            part = codes[at : at + len(_POWERS)]
            total += np.sum(part * _POWERS[: len(part)], dtype=np.uint64) * scale
            scale *= _POWERS[-1]
        return total * _INVERSE[0]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and where each text starts; NULL is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def words(column: pa.Array, between: np.ndarray = SPACE, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of every row, in chunks of whole rows of about `chunk_bytes`.

    between: for each of the 256 bytes, whether it separates words."""
    data, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + chunk_bytes, "right")) - 1)
        part, own = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        word = ~between[part]
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        inner = own[1:-1][(own[1:-1] > 0) & (own[1:-1] < len(part))]
        starts[inner] = word[inner]
        ends[inner - 1] = word[inner - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        yield Words(first, part, starts, ends, np.searchsorted(starts, own), own)
        first = last


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive values, by its first position."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = (out + hashes[k : k + n]) * _ODD
    return mixed(out)
