"""Queries without a DuckDB statement, checked against plain-Python versions or their laws."""

import math
import os
import tempfile

from hearth.operators import ingest
from hearth.plans import jobs, refresh
from hearth.schema import FEED_COLUMNS, FEED_KEY, FEED_METRICS
from hearth.sources import feed, lake
from hearth.sources import tables as table_files

METRICS = [name for m in FEED_METRICS for name in (m, m + "_yoy")]


def _key(r):
    return tuple(r[c] for c in FEED_KEY)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_revised_rows_match_plain_python(spark, tables):
    folder = os.path.join(tables, "odd")
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet")
    stored = lake.read_lake(spark, f"{folder}/market_history.parquet")
    incoming = feed.read_feed(lines)
    by_key = {}
    for r in stored.collect():
        by_key.setdefault(_key(r), []).append(r)
    want = {}
    for r in incoming.collect():
        k = _key(r)
        if None in k or k not in by_key:
            continue
        changed = [m for m in METRICS if any(not _same(r[m], s[m]) for s in by_key[k])]
        if changed:
            want[(r["file_name"], r["line_number"])] = changed
    got = {(r["file_name"], r["line_number"]): list(r["changed_columns"]) for r in ingest.revised_rows(incoming, stored).collect()}
    assert got == want


def test_first_load_matches_plain_python(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet")
    incoming = feed.read_feed(lines, keep=("file_name", "landed_at", "line_number"))
    empty = spark.createDataFrame([], lake.FEED_SCHEMA)
    got = sorted((r["file_name"], r["line_number"]) for r in ingest.appended_rows(incoming, empty).collect())
    rows, seen, want = incoming.collect(), set(), []
    for _, name in sorted({(r["landed_at"], r["file_name"]) for r in rows}):
        new = [r for r in rows if r["file_name"] == name and (None in _key(r) or _key(r) not in seen)]
        want += [(r["file_name"], r["line_number"]) for r in new]
        seen |= {_key(r) for r in new if None not in _key(r)}
    assert got == sorted(want)


def test_compaction_keeps_rows_and_reduces_files(spark, tables):
    source = spark.read.parquet(os.path.join(tables, "sf0.01", "market_history.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="lake-"), "lake")
    source.repartition(12).write.parquet(path)
    before = table_files.file_count(spark, path)
    compacted = lake.compact_lake(spark, path, target_file_bytes=64 * 1024 * 1024)
    assert table_files.file_count(spark, path) < before
    assert sorted(map(str, compacted.collect())) == sorted(map(str, source.select(*FEED_COLUMNS).collect()))


def test_report_changes_match_plain_diff(spark, tables):
    folder = os.path.join(tables, "odd")
    before, after = refresh.report_after_load(
        jobs.lake_of(spark, folder), jobs.landed_rows(spark, folder), jobs.states_of(spark, folder)
    )
    keys = ["period_begin", "period_end", "state_name", "region_type", "region_name", "duration"]
    b = {tuple(r[k] for k in keys): r for r in before.collect()}
    a = {tuple(r[k] for k in keys): r for r in after.collect()}

    def differs(x, y):
        for c in x.asDict():
            p, q = x[c], y[c]
            if isinstance(p, float) and isinstance(q, float):
                if not math.isclose(p, q, rel_tol=1e-9):
                    return True
            elif p != q:
                return True
        return False

    want = {k: "added" for k in a.keys() - b.keys()}
    want.update({k: "removed" for k in b.keys() - a.keys()})
    want.update({k: "changed" for k in a.keys() & b.keys() if differs(a[k], b[k])})
    got = {tuple(r[k] for k in keys): r["change"] for r in refresh.report_changes(before, after).collect()}
    assert got == want and want


def test_stage_count_laws(spark, tables):
    counts = {r["stage"]: r["rows"] for r in jobs.stage_counts(spark, os.path.join(tables, "odd")).collect()}
    assert counts["staged"] == counts["lake"]
    assert counts["fact"] == counts["cleaned"]
    assert counts["with_state"] <= counts["with_listings"] <= counts["staged"]
    assert counts["cleaned"] <= counts["with_state"]
    assert len(counts) == 14
