"""Token ids against the tokenizers library, and exact round trips."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearth.llm import bpe

ENCODER = bpe.Encoder(bpe.read_vocabulary())
LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@pytest.fixture
def short_pieces(monkeypatch):
    monkeypatch.setattr(bpe, "PIECE_CHARACTERS", 37)
    monkeypatch.setattr(bpe, "WINDOW", 16)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aab'tsll 1!\n\té漢🙂  \x85x"), min_size=30, max_size=400))
def test_joined_pieces_equal_the_whole(text):
    kept = bpe.PIECE_CHARACTERS, bpe.WINDOW
    bpe.PIECE_CHARACTERS, bpe.WINDOW = 29, 16
    try:
        assert ENCODER.encode(text) == expected(text)
    finally:
        bpe.PIECE_CHARACTERS, bpe.WINDOW = kept


def test_long_texts_without_spaces(short_pieces):
    rng = random.Random(5)
    for letters in ("a", "ab", "etaoinshrdlu", "0123456789", "é漢字", " ", "\n ", "!'?s"):
        text = "".join(rng.choice(letters) for _ in range(5000))
        assert ENCODER.encode(text) == expected(text)
    text = ("word " * 6 + "<|endoftext|>") * 50
    assert ENCODER.encode(text) == expected(text)
    assert ENCODER.decode(ENCODER.encode(text)) == text


def test_tables(spark, documents):
    rows = [(1, None), (2, ""), (3, "Hello  world <|endoftext|> é漢🙂"), (3, "again"), (4, "x" * 70_000 + " end")]
    docs = documents(rows)
    vocabulary = bpe.read_vocabulary()
    found = sorted(map(tuple, bpe.token_digests(docs, vocabulary).collect()))
    ids = {t: expected(t or "") for _, t in rows}
    assert found == sorted((i, len(ids[t]), sha256(np.array(ids[t], "<u4").tobytes()).hexdigest(), sha256((t or "").encode()).hexdigest()) for i, t in rows)
    encoded = bpe.encode_texts(docs, vocabulary)
    assert sorted((r.doc_id, r.tokens) for r in encoded.collect()) == sorted((i, ids[t]) for i, t in rows)
    assert sorted(map(tuple, bpe.decode_tokens(encoded, vocabulary).collect())) == sorted((i, t or "") for i, t in rows)
    assert bpe.token_digests(documents([]), vocabulary).collect() == []
