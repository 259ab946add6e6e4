"""Byte-pair encoding and decoding of whole texts, long ones by tree concatenation.

A long text is cut in pieces without regard to its words; the pieces are encoded in parallel
and joined in pairs, the pairs again, up to the whole.  At each join a window of tokens on
either side is decoded and encoded anew.  When its first and last tokens come out as they
were, the tokens beyond can't change, and the join is done; else the window doubles.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_CHARACTERS = 1 << 14
#: Tokens on either side of a join in its first window, and those that must come out alike at each end.
WINDOW, ALIKE = 64, 4
#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_names() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable bytes for
    themselves, the others for characters from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes and decodes as the vocabulary of a byte-level BPE tokenizer file does."""

    def __init__(self, vocabulary: str):
        """vocabulary: the contents of a tokenizer's JSON file, whose ids rank its merges."""
        described, names = json.loads(vocabulary), _byte_names()
        special = {x["content"]: x["id"] for x in described["added_tokens"]}
        ranks = {bytes(names[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
        self._base = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        if len(text) <= PIECE_CHARACTERS:
            return self._base.encode(text, allowed_special="all")
        pieces = [text[i : i + PIECE_CHARACTERS] for i in range(0, len(text), PIECE_CHARACTERS)]
        parts = self._base.encode_batch(pieces, num_threads=2, allowed_special="all")
        while len(parts) > 1:
            parts = [self._join(*parts[i : i + 2]) for i in range(0, len(parts), 2)]
        return parts[0]

    def _join(self, left: list[int], right: list[int] | None = None) -> list[int]:
        if right is None:
            return left
        size = WINDOW
        while True:
            start, end = max(0, len(left) - size), min(len(right), size)
            size *= 2
            try:
                text = self._base.decode_bytes(left[start:] + right[:end]).decode()
            except UnicodeDecodeError:  # the window's edge is inside a character
                size = size // 2 + 1
                continue
            joint = self._base.encode(text, allowed_special="all")
            if (not start or joint[:ALIKE] == left[start : start + ALIKE]) and (end == len(right) or joint[-ALIKE:] == right[end - ALIKE : end]):
                return left[:start] + joint + right[end:]

    def decode(self, tokens: list[int]) -> str:
        return self._base.decode_bytes(tokens).decode("utf-8", errors="replace")


@lru_cache(2)
def _encoder(vocabulary: str) -> Encoder:
    """Kept between the tasks of a worker, as building it takes longer than a small task."""
    return Encoder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The contents of a tokenizer file; by default byte_bpe_50k.json in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _by_batch(docs: DataFrame, vocabulary: str, work: Callable[[Encoder, pa.RecordBatch], dict[str, pa.Array]], schema: str) -> DataFrame:
    # The vocabulary has a fixed size; executors needn't have its file.
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            # Tokens take more room than text: a few hundred rows at a time.
            for at in range(0, batch.num_rows, 500):
                yield pa.RecordBatch.from_pydict(work(encoder, batch.slice(at, 500)))

    return docs.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, tokens): the token ids of every whole text.

    NULL and empty texts have no tokens.  Special tokens written out in a text count as
    such.  One row for each row given, repeated ones too; other columns are ignored."""

    def work(encoder: Encoder, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"doc_id": batch["doc_id"], "tokens": pa.array([encoder.encode(x or "") for x in batch["text"].to_pylist()], pa.list_(pa.int32()))}

    return _by_batch(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")), vocabulary, work, "doc_id long, tokens array<int>")


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, text) of (doc_id, tokens); NULL tokens give an empty text."""

    def work(encoder: Encoder, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"doc_id": batch["doc_id"], "text": pa.array([encoder.decode(x or []) for x in batch["tokens"].to_pylist()], pa.string())}

    return _by_batch(encoded.select("doc_id", "tokens"), vocabulary, work, "doc_id long, text string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each text's number of tokens, and hashes by which another tokenizer's ids, or a stored copy
    of the text, can be compared with them: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    The first hash is of the ids as little-endian 32-bit integers, the second of the text
    that they decode to."""

    def work(encoder: Encoder, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = []
        for text in batch["text"].to_pylist():
            tokens = encoder.encode(text or "")
            rows.append((len(tokens), sha256(np.array(tokens, "<u4").tobytes()).hexdigest(), sha256(encoder.decode(tokens).encode()).hexdigest()))
        n, ids, decoded = zip(*rows) if rows else ((), (), ())
        return {"doc_id": batch["doc_id"], "n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(ids, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())}

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _by_batch(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), vocabulary, work, schema)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and hashes of the `documents` table."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary())
