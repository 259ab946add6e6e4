"""Feed parsing checked against a plain-Python reading of the same rules."""

import datetime as dt
import gzip
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from hearth.schema import FEED_COLUMNS, INTEGER_COLUMNS, LINES_SCHEMA, STRING_COLUMNS, TIMESTAMP_COLUMNS
from hearth.sources import feed

UTC = dt.timezone.utc


def py_fields(line):
    """Fields of a line, read from left to right.  One that starts with a quote goes on to the first tab after
    its closing quote; if other text comes before that tab, its quotes stay."""
    out, i = [], 0
    while i <= len(line):
        quoted = re.match(r'"((?:[^"]|"")*+)"([^\t]*)', line[i:])
        if quoted:
            out.append(quoted[0] if quoted[2] else quoted[1].replace('""', '"'))
            i += quoted.end() + 1
        elif re.match(r'"[^"]*$', line[i:]):
            out.append(line[i + 1 :])
            break
        else:
            end = line.find("\t", i) % (len(line) + 1)
            out.append(line[i:end])
            i = end + 1
    return [f if f != "" else None for f in out]


def py_timestamp(text):
    forms = [
        (r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"),
        (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} Z$", "%Y-%m-%d %H:%M:%S Z"),
        (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6} Z$", "%Y-%m-%d %H:%M:%S.%f Z"),
        (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", "%Y-%m-%dT%H:%M:%SZ"),
    ]
    for pattern, fmt in forms:
        if re.match(pattern, text, re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)
            except ValueError:
                return None
    return None


def py_value(name, text):
    if text is None:
        return None
    if name in STRING_COLUMNS:
        return text
    if name in TIMESTAMP_COLUMNS:
        return py_timestamp(text)
    if name in INTEGER_COLUMNS:
        if not re.match(r"^[+-]?[0-9]+$", text):
            return None
        v = int(text)
        limit = 2**63 if name in ("region_id", "region_type_id") else 2**31
        return v if -limit <= v < limit else None
    if re.match(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$", text):
        return float(text)
    return None


def py_read(rows):
    out = {}
    for r in rows:
        if r["line_number"] == 1 or r["line"] == "":
            continue
        fields = py_fields(r["line"])
        fields = (fields + [None] * 40)[:40]
        out[(r["file_name"], r["line_number"])] = [py_value(n, f) for n, f in zip(FEED_COLUMNS, fields)]
    return out


def py_reject(line):
    fields = py_fields(line)
    if len(fields) != 40:
        return ("field_count", None)
    for name, text in zip(FEED_COLUMNS, fields):
        if text is not None and name not in STRING_COLUMNS and py_value(name, text) is None:
            return ("bad_value", name)
    return None


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.astimezone(UTC).replace(tzinfo=None)
    return a == b


# Made-up feed lines for the test, covering quoting and malformed cells.
_METRIC_TEXT = ["7" if c in INTEGER_COLUMNS else "1.5" for c in FEED_COLUMNS[7:39]]
_GOOD = "\t".join(
    ["2024-01-01", "2024-01-07", '"metro"', "2", '"A, CA metro area"', "101", '"1 weeks"']
    + _METRIC_TEXT
    + ["2024-01-10 12:34:56.789 Z"]
)
HAND_MADE = [
    (1, "PERIOD_BEGIN\tPERIOD_END"),
    (2, _GOOD),
    (3, _GOOD.replace('"A, CA metro area"', '"Mount\tUlis, ""Q"", ZG"')),
    (4, _GOOD.replace("\t101\t", "\t12.0\t")),
    (5, _GOOD.replace("\t1.5\t", "\tNA\t", 1)),
    (6, _GOOD.replace("2024-01-01", "2024-02-30", 1)),
    (7, _GOOD.replace("2024-01-07", "2024-01-07T00:00:00Z", 1)),
    (8, "\t".join(_GOOD.split("\t")[:20])),
    (9, _GOOD + "\textra"),
    (10, ""),
    (11, _GOOD.replace("\t1.5\t", "\t\t", 1)),
    (12, _GOOD.replace("\t1.5\t", "\t-2.5e3\t", 1)),
    (13, _GOOD.replace('"A, CA metro area"', '"A, CA metro area')),
    (14, "\t" + _GOOD),
    (15, _GOOD.replace('"A, CA metro area"', 'Ab"c, CA')),
    (16, _GOOD.replace("2024-01-01", "", 1).replace('"A, CA metro area"', '"Tab\there, CA"')),
    (17, _GOOD.replace("2024-01-01\t2024-01-07", "\t", 1).replace('"metro"', '"me\ttro"')),
    (18, _GOOD.replace("2024-01-01", '""', 1).replace('"A, CA metro area"', '"A ""x""\tB, CA"')),
]


def _hand_made_lines(spark):
    rows = [(i, "hand.tsv", n, line, dt.datetime(2024, 1, 10, tzinfo=UTC)) for i, (n, line) in enumerate(HAND_MADE)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", None])
def test_read_feed_matches_plain_python(spark, tables, scale):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if scale is None:
        lines = _hand_made_lines(spark)
    else:
        lines = spark.read.parquet(os.path.join(tables, scale, "feed_lines.parquet"))
    want = py_read(lines.collect())
    got = {(r["file_name"], r["line_number"]): list(r)[:40] for r in feed.read_feed(lines).collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        for name, a, b in zip(FEED_COLUMNS, got[key], values):
            assert _same(a, b), (key, name, a, b)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", None])
def test_rejects_match_plain_python(spark, tables, scale):
    if scale is None:
        lines = _hand_made_lines(spark)
    else:
        lines = spark.read.parquet(os.path.join(tables, scale, "feed_lines.parquet"))
    want = {}
    for r in lines.collect():
        if r["line_number"] == 1 or r["line"] == "":
            continue
        verdict = py_reject(r["line"])
        if verdict:
            want[(r["file_name"], r["line_number"])] = verdict
    got = {(r["file_name"], r["line_number"]): (r["reason"], r["column_name"]) for r in feed.feed_rejects(lines).collect()}
    assert got == want


def test_hand_made_cells(spark):
    rows = {r["line_number"]: r for r in feed.read_feed(_hand_made_lines(spark)).collect()}
    assert rows[3]["region_name"] == 'Mount\tUlis, "Q", ZG'
    assert rows[4]["region_id"] is None
    assert rows[5]["adjusted_average_new_listings"] is None
    assert rows[6]["period_begin"] is None
    assert rows[7]["period_end"] == dt.datetime(2024, 1, 7)
    assert rows[8]["median_sale_ppsf"] is None and rows[8]["last_updated"] is None and rows[8]["region_id"] == 101
    assert rows[12]["adjusted_average_new_listings"] == -2500.0
    assert (rows[16]["period_begin"], rows[16]["region_name"], rows[16]["region_id"]) == (None, "Tab\there, CA", 101)
    assert (rows[17]["region_type"], rows[17]["region_type_id"]) == ("me\ttro", 2)
    assert rows[18]["region_name"] == 'A "x"\tB, CA'
    assert 10 not in rows and 1 not in rows


def test_strict_read_fails_on_malformed_lines(spark):
    with pytest.raises(feed.FeedFormatError, match="hand.tsv line"):
        feed.read_feed_strict(_hand_made_lines(spark))
    clean_lines = _hand_made_lines(spark).where(F.col("line_number").isin(1, 2, 3, 10, 11))
    assert feed.read_feed_strict(clean_lines).count() == 3


def test_headers_are_known_by_their_place(spark, tmp_path):
    header = "\t".join(c.upper() for c in FEED_COLUMNS)
    (tmp_path / "renamed.tsv").write_text(header.replace("PERIOD_BEGIN", "WEEK_BEGIN") + "\n" + _GOOD + "\n\n" + HAND_MADE[2][1] + "\n")
    with gzip.open(tmp_path / "packed.tsv.gz", "wt") as out:
        out.write(header + "\r\n" + _GOOD + "\r\n")
    (tmp_path / "empty.tsv").write_text("")
    found = feed.read_feed_files(spark, str(tmp_path)).collect()
    assert sorted((r.file_name, r.region_name) for r in found) == [("packed.tsv.gz", "A, CA metro area"), ("renamed.tsv", "A, CA metro area"), ("renamed.tsv", 'Mount\tUlis, "Q", ZG')]
    assert all(r.last_updated == dt.datetime(2024, 1, 10, 12, 34, 56, 789000) for r in found)


def test_header_check(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "sf0.001", "feed_lines.parquet"))
    got = feed.header_check(lines).collect()
    assert got and all(r["header_ok"] and r["fields"] == 40 and r["first_mismatch"] is None for r in got)
    bad = feed.header_check(_hand_made_lines(spark)).collect()[0]
    assert bad["fields"] == 2 and not bad["header_ok"] and bad["first_mismatch"] is None
