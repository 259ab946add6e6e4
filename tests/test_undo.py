"""An undone load against a plain-Python removal and file-by-file reload."""

import os
from collections import Counter

import pytest

from hearth.operators.undo import undo_load
from hearth.plans import jobs
from hearth.schema import FEED_KEY
from hearth.sources.lake import read_lake


def key(row):
    return tuple(row[c] for c in FEED_KEY)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_undo_newest_load(spark, tables, tmp_path, scale):
    folder, lake = os.path.join(tables, scale), str(tmp_path / "lake")
    spark.read.parquet(f"{folder}/market_history.parquet").write.parquet(f"{lake}/base")
    rows = read_lake(spark, lake).select(*FEED_KEY, "last_updated").collect()
    newest = max(r.last_updated for r in rows if r.last_updated)
    removed, left = (Counter(key(r) for r in rows if (r.last_updated == newest) is bad) for bad in (True, False))
    stored, reloaded = set(left), Counter()
    landed = jobs.landed_rows(spark, folder).select(*FEED_KEY, "file_name", "landed_at").collect()
    for file in sorted({(r.landed_at, r.file_name) for r in landed}):
        new = [key(r) for r in landed if (r.landed_at, r.file_name) == file and (None in key(r) or key(r) not in stored)]
        reloaded.update(new)
        stored.update(new)
    got = {key(r): tuple(r)[len(FEED_KEY) :] for r in undo_load(spark, jobs.lines_of(spark, folder), lake).collect()}
    assert got == {k: (n, left[k], reloaded[k], not left[k] and not reloaded[k]) for k, n in removed.items()}
    assert Counter(map(key, read_lake(spark, lake).collect())) == left + reloaded
    # No load has this time, so nothing is removed.
    assert undo_load(spark, jobs.lines_of(spark, folder).limit(0), lake, loaded_at=1).collect() == []
    assert Counter(map(key, read_lake(spark, lake).collect())) == left + reloaded
