"""The insert-only load, the merge and the streaming load against plain-Python versions."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hearth.operators import ingest
from hearth.schema import FEED_COLUMNS, FEED_KEY
from hearth.sources import feed
from hearth.streaming.ingest_stream import ingest_stream

SCALE = "sf0.001"


def _inputs(spark, tables):
    folder = os.path.join(tables, SCALE)
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet")
    lake = spark.read.parquet(f"{folder}/market_history.parquet")
    return lines, lake


def _key(r):
    return tuple(r[c] for c in FEED_KEY)


def _scratch_lake(spark, tables):
    path = os.path.join(tempfile.mkdtemp(prefix="lake-"), "lake")
    spark.read.parquet(os.path.join(tables, SCALE, "market_history.parquet")).write.parquet(f"{path}/base")
    return path


def test_appended_rows_match_file_by_file_load(spark, tables):
    lines, lake = _inputs(spark, tables)
    incoming = feed.read_feed(lines, keep=("file_name", "landed_at", "line_number"))
    got = sorted((r["file_name"], r["line_number"]) for r in ingest.appended_rows(incoming, lake).collect())

    stored = {_key(r) for r in lake.collect() if None not in _key(r)}
    rows = incoming.collect()
    want = []
    for landed, name in sorted({(r["landed_at"], r["file_name"]) for r in rows}):
        batch = [r for r in rows if r["file_name"] == name]
        new = [r for r in batch if None in _key(r) or _key(r) not in stored]
        want += [(r["file_name"], r["line_number"]) for r in new]
        stored |= {_key(r) for r in new if None not in _key(r)}
    assert got == sorted(want)


def test_new_records_plain_and_null_safe(spark, tables):
    lines, lake = _inputs(spark, tables)
    incoming = feed.read_feed(lines)
    stored = [_key(r) for r in lake.collect()]
    plain = {k for k in stored if None not in k}
    every = set(stored)
    rows = incoming.collect()
    want_plain = sorted((r["file_name"], r["line_number"]) for r in rows if None in _key(r) or _key(r) not in plain)
    want_safe = sorted((r["file_name"], r["line_number"]) for r in rows if _key(r) not in every)
    got_plain = sorted((r["file_name"], r["line_number"]) for r in ingest.new_records(incoming, lake).collect())
    got_safe = sorted(
        (r["file_name"], r["line_number"]) for r in ingest.new_records(incoming, lake, null_safe=True).collect()
    )
    assert got_plain == want_plain
    assert got_safe == want_safe


def test_load_laws(spark, tables):
    lines, _ = _inputs(spark, tables)
    path = _scratch_lake(spark, tables)
    appended, counts = ingest.ingest(spark, lines, path)
    n = appended.count()
    assert n == counts.agg(F.sum("rows_new")).first()[0]
    assert sorted(map(tuple, counts.select("file_name", "rows_extracted").collect())) == sorted(map(tuple, feed.read_feed(lines).groupBy("file_name").count().collect()))
    again, _ = ingest.ingest(spark, lines, path)
    stored = ingest.read_load_counts(spark, path)
    assert stored.select("load").distinct().count() == 2
    assert stored.agg(F.sum("rows_new")).first()[0] == ingest.read_loads(spark, path).count() == n + again.count()
    missing = F.lit(False)
    for c in FEED_KEY:
        missing = missing | F.col(c).isNull()
    assert again.count() == again.where(missing).count()


def test_first_load_needs_missing_lake(spark, tables):
    lines, _ = _inputs(spark, tables)
    path = os.path.join(tempfile.mkdtemp(prefix="lake-"), "lake")
    appended, _ = ingest.ingest(spark, lines, path)
    assert appended.count() > 0
    corrupt = os.path.join(tempfile.mkdtemp(prefix="lake-"), "lake")
    os.makedirs(corrupt)
    with open(os.path.join(corrupt, "part-0.parquet"), "wb") as f:
        f.write(b"not parquet at all")  # made up for the test: an unreadable lake file
    with pytest.raises(Exception):
        ingest.ingest(spark, lines, corrupt)
    assert not os.path.exists(os.path.join(corrupt, "loads"))


def test_stream_equals_batch(spark, tables):
    lines, _ = _inputs(spark, tables)
    batch_lake = _scratch_lake(spark, tables)
    batch, _ = ingest.ingest(spark, lines, batch_lake)

    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for f in lines.select("file_name", "landed_at").distinct().collect():
        text = [r["line"] for r in lines.where(F.col("file_name") == f["file_name"]).orderBy("line_number").collect()]
        path = os.path.join(landing, f["file_name"])
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(text) + "\n")
        os.utime(path, (f["landed_at"].timestamp(), f["landed_at"].timestamp()))
    stream_lake = _scratch_lake(spark, tables)
    got = ingest_stream(spark, landing, stream_lake, os.path.join(root, "checkpoint"))
    cols = FEED_COLUMNS + ["file_name"]
    assert sorted(map(str, got.select(cols).collect())) == sorted(map(str, batch.select(cols).collect()))
    # A restart with nothing new processes nothing again.
    again = ingest_stream(spark, landing, stream_lake, os.path.join(root, "checkpoint"))
    assert again.count() == got.count()


def _asc_nulls_last(v):
    return (1, 0) if v is None else (0, v)


def _desc_nulls_last(v):
    if v is None:
        return (1, 0)
    if isinstance(v, (int, float)):
        return (0, -v)
    if isinstance(v, dt.datetime):
        return (0, -v.timestamp())
    return (0, tuple(-ord(ch) for ch in v) + (1,))


def test_merge_matches_plain_python(spark, tables):
    lines, lake = _inputs(spark, tables)
    incoming = feed.read_feed(lines, keep=("file_name", "landed_at", "line_number"))
    got = sorted(str(tuple(r)) for r in ingest.merged_lake(lake, incoming).collect())

    candidates = [(r, 0, None, None, None) for r in lake.collect()]
    candidates += [(r, 1, r["landed_at"], r["line_number"], r["file_name"]) for r in incoming.collect()]
    kept, best = [], {}
    for row, from_file, landed, line, name in candidates:
        k = _key(row)
        if None in k:
            kept.append(row)
            continue
        rank = (
            _desc_nulls_last(row["last_updated"]), -from_file, _desc_nulls_last(landed),
            _desc_nulls_last(line), _desc_nulls_last(name),
        ) + tuple(_asc_nulls_last(row[c]) for c in FEED_COLUMNS)
        if k not in best or rank < best[k][0]:
            best[k] = (rank, row)
    kept += [row for _, row in best.values()]
    want = sorted(str(tuple(r[c] for c in FEED_COLUMNS)) for r in kept)
    assert got == want
