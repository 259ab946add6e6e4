"""Finds personal data by its form, and the words of the same documents that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are the protected entities.  A word
that keeps company with one of them can reveal it even when the entity itself is cut.  How strongly
it does is estimated from all documents: the pointwise mutual information of word and entity,
as a share of all the information that the entity carries.  Words beyond a threshold are found too,
wherever they stand in a document that has the entity, for `redact` to generalise.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.tables import materialize

KINDS = ("email", "ip", "card", "phone", "term")
#: Share of an entity's information from which a word reveals it.
DISCLOSURE = 0.9
#: Documents that each word counts as having besides its own, with entities as often as in all documents.
#: They keep the estimate for a word of one or two documents from being certain.
PRIOR_DOCUMENTS = 0.5
#: Different words that a task counts before it passes their counts on.
COUNTED_WORDS = 300_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only; later ones can't do better.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Names can have two letters; a single letter is an initial or a sign.
_TERM = re.compile(r"[^\W\d_]{2,}")
_FINDING = "array<struct<kind:int,start:int,end:int>>"
_KINDS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ to both sides: a search from the left is slow in long runs of letters.
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of each e-mail address, IP address, card and phone number, in characters."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _name(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _entity(text: str, kind: int, start: int, end: int) -> int:
    """A number for the entity, however it is written."""
    return _name(f"{kind}:{re.sub(r'[ ().-]', '', text[start:end]) if kind > 1 else text[start:end].lower()}")


def _without(text: str, spans: Iterable[tuple[int, int, int]]) -> str:
    """The text with a 0 for each character of an entity, so that other words keep their places."""
    parts, at = [], 0
    for start, end in sorted((s, e) for _, s, e in spans):
        if end > at:
            parts += [text[at : max(at, start)], "0" * (end - max(at, start))]
            at = end
    return "".join([*parts, text[at:]])


def _terms(text: str) -> set[str]:
    return {x.lower() for x in set(_TERM.findall(text))}


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, with its text if it has entities; and rows of (term, n): how many documents have a word."""
    schema = pa.schema([("doc_id", pa.int64()), ("spans", _KINDS), ("entities", pa.list_(pa.int64())), ("text", pa.string()), ("term", pa.string()), ("n", pa.int64())])
    counts: Counter[str] = Counter()

    def counted() -> Iterator[pa.RecordBatch]:
        yield from pa.table({"term": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())}).to_batches(50_000)
        counts.clear()

    def full(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch[f.name] if f.name in batch.schema.names else pa.nulls(len(batch), f.type) for f in schema], schema=schema)

    for batch in batches:
        spans, names, texts = [], [], []
        for item in batch["text"]:
            text = item.as_py() or ""
            found = entities(text)
            counts.update(_terms(_without(text, found) if found else text))
            spans.append([dict(zip(("kind", "start", "end"), x)) for x in found])
            names.append(list({_entity(text, *x) for x in found}))
            texts.append(text if found else None)
            if len(counts) >= COUNTED_WORDS:
                yield from map(full, counted())
        yield full(pa.record_batch([batch["doc_id"], pa.array(spans, _KINDS), pa.array(names, pa.list_(pa.int64())), pa.array(texts, pa.string())], ["doc_id", "spans", "entities", "text"]))
    yield from map(full, counted())


def _spans(item: pa.Scalar) -> list[tuple[int, int, int]]:
    return [(s["kind"], s["start"], s["end"]) for s in item.as_py()]


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(place, term): each word of each document once."""
    for batch in batches:
        for place, text, spans in zip(batch["place"], batch["text"], batch["spans"]):
            terms = pa.array(_terms(_without(text.as_py(), _spans(spans))), pa.string())
            yield pa.record_batch([pa.array([place.as_py()] * len(terms), pa.int64()), terms], ["place", "term"])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds every occurrence of a document's `terms` to its spans."""
    for batch in batches:
        marked = []
        for item, spans, terms in zip(batch["text"], batch["spans"], batch["terms"]):
            found = spans.as_py()
            if telling := set(terms.as_py() or ()):
                words = _TERM.finditer(_without(item.as_py(), _spans(spans)))
                found += [{"kind": len(KINDS) - 1, "start": m.start(), "end": m.end()} for m in words if m[0].lower() in telling]
            marked.append(found)
        yield pa.record_batch([batch["doc_id"], pa.array(marked, _KINDS)], ["doc_id", "spans"])


def _telling_terms(found: DataFrame, counts: DataFrame, everything: int) -> DataFrame:
    """(place, terms): the words of each document that reveal an entity of it.

    found has place, spans, entities and text of the documents with entities, counts has (term, n_term)."""
    held = found.select("place", F.explode("entities").alias("entity"))
    # Entities of the same documents are revealed by the same words: one stands for all, else a long
    # list of addresses would pair each of them with each word.
    alike = held.groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor(F.xxhash64("place")).alias("where"))
    held = held.join(alike, "entity").select("place", "n_entity", "where").distinct()
    words = found.select("place", "text", "spans").mapInArrow(_list_terms, "place long, term string").join(counts, "term")
    rarity = F.lit(float(everything)) / F.col("n_entity")

    def reveals(n_both: Column) -> Column:
        information = F.log((n_both * rarity + PRIOR_DOCUMENTS) / (F.col("n_term") + PRIOR_DOCUMENTS))
        return (rarity > 1) & (information >= DISCLOSURE * F.log(rarity))

    # Most words are too common to reveal the entity even if all its documents had them.
    pairs = materialize(words.join(held, "place").where(reveals(F.least("n_term", "n_entity"))), "company")
    key = ["where", "n_entity", "term", "n_term"]
    telling = pairs.groupBy(*key).agg(F.count("*").alias("n_both")).where(reveals(F.col("n_both"))).select(*key)
    return pairs.join(telling, key, "left_semi").groupBy("place").agg(F.collect_set("term").alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): every entity and every word that reveals one, as (kind, start, end).

    kind is a place in KINDS, start and end count characters, and spans are in that order.  NULL
    and empty texts have none.  One row for each row given; other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    read = texts.mapInArrow(_find, f"doc_id long, spans {_FINDING}, entities array<long>, text string, term string, n long")
    read = materialize(read.withColumn("place", F.monotonically_increasing_id()), "entities")
    found = read.where("term IS NULL").select("place", "doc_id", "spans", "entities", "text")
    counts = read.where("term IS NOT NULL").groupBy("term").agg(F.sum("n").alias("n_term"))
    terms = _telling_terms(found.where("text IS NOT NULL"), counts, found.count())
    return found.join(terms, "place", "left").select("doc_id", "spans", "text", "terms").mapInArrow(_mark, f"doc_id long, spans {_FINDING}")


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, text) with each span replaced by its kind, as [EMAIL]; overlapping ones by the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for item, spans in zip(batch["text"], batch["spans"]):
                text, parts, at = item.as_py() or "", [], 0
                for start, end, kind in sorted((s["start"], -s["end"], s["kind"]) for s in spans.as_py() or []):
                    if start >= at:
                        parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
                        at = -end
                texts.append("".join([*parts, text[at:]]))
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(found.select("doc_id", "spans").dropDuplicates(["doc_id"]), "doc_id", "left")
    return rows.mapInArrow(run, "doc_id long, text string")


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x.kind), x.start, x.end)), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in `documents`: counts by kind, the spans, and a hash of those found by form."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    by_form = F.filter("spans", lambda x: x.kind < len(KINDS) - 1)
    return found.select("doc_id", *map(count, range(4)), F.sha2(_written(by_form), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
