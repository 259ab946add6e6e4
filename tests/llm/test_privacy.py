"""Entities against plain searches from the left, and words that reveal them.
All addresses and numbers are made up for the test."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearth.llm import privacy


def plain(text):
    """Every pattern searched as it is defined."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for kind, pattern, least, most in ((2, r"[0-9]([\x20-]?[0-9])+", 13, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            valid = kind == 3 or sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            if least <= len(digits) <= most and valid:
                found.append((kind, *m.span()))
    return found


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from([*"a.@-1 +(é_%0", "a@b.c", "1.2.3.4", "255", "4111 1111 1111 1111", "+49 (30) 1234-567", "..", "@@"]), max_size=30).map("".join))
def test_entities_equal_plain_searches(text):
    assert privacy.entities(text) == plain(text)


def test_long_runs_are_quick():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "1." * 200_000, "+1" + "(" * 300_000, "a@" * 100_000):
        privacy.entities(text)


def test_words_that_reveal_an_entity(documents):
    rows = [(i, f"word{'abcdefghij'[i % 10]}x filler text number here the zanzibar office has mail joe@example.org and more text") for i in range(5)]
    rows += [(100 + i, "filler text number here the office has mail and more text " * 3) for i in range(60)]
    rows += [(200, None), (201, ""), (202, "é 1.2.3.4")]
    docs = documents(rows).withColumns({"spans": F.lit("x"), "term": F.lit(1)})
    found = privacy.find_personal_data(docs)
    by_id = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert len(by_id) == len(rows) and by_id[200] == by_id[201] == by_id[100] == [] and by_id[202] == [(1, 2, 9)]
    words = {rows[i][1][a:b] for i in range(5) for kind, a, b in by_id[i] if kind == 4}
    assert words == {"zanzibar"}
    text = {r.doc_id: r.text for r in privacy.redact(docs, found).collect()}
    assert "the [TERM] office has mail [EMAIL] and" in text[0] and text[202] == "é [IP]" and text[200] == ""
    assert privacy.find_personal_data(documents([])).collect() == []


def test_entities_of_one_or_two_documents_are_judged(documents):
    filler = "the office has mail and more text"
    rows = [(i, filler) for i in range(200)]
    rows += [(300, f"{filler} quillon has mail joe@example.org and more"), (301, f"{filler} marwick has mail ann@example.org and more"), (302, f"{filler} marwick has mail ann@example.org and more")]
    found = {r.doc_id: r.spans for r in privacy.find_personal_data(documents(rows)).collect()}
    text = dict(rows)
    assert [{text[i][s.start : s.end] for s in found[i] if s.kind == 4} for i in (300, 301, 302, 0)] == [{"quillon"}, {"marwick"}, {"marwick"}, set()]


def test_revealing_words_are_marked_wherever_they_stand(documents):
    filler = "the office has mail and more text "
    text = f"Lee {filler * 20} mail joe@example.org and +49 30 1234567 {filler * 60} and LEE"
    found = {r.doc_id: r.spans for r in privacy.find_personal_data(documents([(i, filler) for i in range(200)] + [(300, text), (301, None)])).collect()}
    assert [text[s.start : s.end] for s in found[300] if s.kind == 4] == ["Lee", "LEE"]
    # A word that mostly stands in other documents reveals nothing, also if it is near the address in all that have both.
    rows = [(i, filler + "lee" * (i % 4 == 0)) for i in range(200)] + [(300, text)]
    found = {r.doc_id: r.spans for r in privacy.find_personal_data(documents(rows)).collect()}
    assert not [s for s in found[300] if text[s.start : s.end].lower() == "lee"]
