"""The repaired lake against a plain-Python repair of the same rows."""

import math
import os
from collections import Counter, defaultdict

import pytest

from hearth.operators import repair
from hearth.schema import FEED_COLUMNS, FEED_KEY
from hearth.sources.lake import read_lake


def ascending(value):
    """Sort key: numbers, then NaN, then NULL; text by code point."""
    if value is None:
        return (2, 0)
    return (1, 0) if isinstance(value, float) and math.isnan(value) else (0, value)


def plain(rows):
    told = {part: defaultdict(set) for part in repair.LENDERS}
    for r in rows:
        for part, shared in repair.LENDERS.items():
            group = tuple(r[c] for c in shared)
            if r[part] is not None and None not in group:
                told[part][group].add(r[part])
    best, aside = {}, []
    for r in rows:
        new = dict(r)
        for part, shared in repair.LENDERS.items():
            found = told[part].get(tuple(r[c] for c in shared), ())
            if r[part] is None and len(found) == 1:
                (new[part],) = found
        key = tuple(new[c] for c in FEED_KEY)
        if None in key:
            aside.append(r)
            continue
        loaded = new["last_updated"]
        rank = (loaded is None, -loaded.timestamp() if loaded else 0, [ascending(new[c]) for c in FEED_COLUMNS])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, new)
    return [new for _, new in best.values()], aside


def counted(rows):
    return Counter(str([r[c] for c in FEED_COLUMNS]) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repair(spark, tables, tmp_path, scale):
    lake = str(tmp_path / "lake")
    spark.read.parquet(os.path.join(tables, scale, "market_history.parquet")).write.parquet(f"{lake}/base")
    rows = [r.asDict() for r in read_lake(spark, lake).collect()]
    want, aside = plain(rows)
    found = repair.repair_lake(spark, lake).collect()
    assert counted(found) == counted(want) and len(found) < len(rows)
    assert counted(spark.read.parquet(f"{lake}.set_aside").collect()) == counted(aside)
    assert counted(repair.repair_lake(spark, lake).collect()) == counted(want)
