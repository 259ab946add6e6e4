"""Comparable markets and seasonal patterns against plain Python over the same report."""

import datetime as dt
import math
import os
from collections import defaultdict
from statistics import fmean, pstdev

import numpy as np
import pytest

from compare import assert_same_rows, rows_of_spark
from hearth.operators import markets
from hearth.plans import jobs

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def report(spark, tables, request):
    folder = os.path.join(tables, request.param)
    return folder, [r for r in jobs.metro_report_by_id(spark, folder).collect() if r.region_id is not None]


def mean(values):
    values = [float(x) for x in values if x is not None]
    return fmean(values) if values else None


def plain_peers(places, k):
    out = {}
    for i, a in places.items():
        found = sorted((math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b))), j) for j, b in places.items() if j != i)
        out[i] = found[:k]
    return out


def test_comparable_markets(spark, report):
    folder, rows = report
    by_metro = defaultdict(list)
    for r in rows:
        by_metro[r.region_id].append(r)
    newest = max(r.period_begin for r in rows if r.period_begin)
    profile, change = {}, {}
    for i, own in by_metro.items():
        values = [mean(r[c] for r in own) for c in markets.PROFILE]
        if None not in values:
            profile[i] = values
        now, before = (mean(r.avg_active_listings for r in own if r.period_begin == at) for at in (newest, newest - 364 * DAY))
        change[i] = now / before - 1 if now is not None and before else None
    scale = [(fmean(x), pstdev(x)) for x in zip(*profile.values())]
    places = {i: [(x - m) / s if s else 0.0 for x, (m, s) in zip(v, scale)] for i, v in profile.items()}
    peers = plain_peers(places, 5)
    want = []
    for i in by_metro:
        found = peers.get(i) or [(None, None)]
        want += [(i, rank if j is not None else None, j, d, change[i], change.get(j)) for rank, (d, j) in enumerate(found, 1)]
    assert_same_rows(rows_of_spark(jobs.comparable_markets(spark, folder)), want, rel=1e-6)


def test_nearest_places_over_many_cells(spark):
    rng = np.random.default_rng(4)
    places = {i: [float(x) for x in rng.integers(0, 12, 3)] for i in range(700)}
    # A third of all regions are alike.
    places |= {i: [3.0, 3.0, 3.0] for i in range(700, 1000)}
    table = spark.createDataFrame(list(places.items()), "region_id long, place array<double>")
    found = defaultdict(list)
    for r in markets.nearest_places(table, 4, cell=20).orderBy("region_id", "peer_rank").collect():
        found[r.region_id].append((r.distance, r.peer_region_id))
    assert found == plain_peers(places, 4)


def test_few_places(spark):
    table = lambda rows: spark.createDataFrame(rows, "region_id long, place array<double>")
    assert markets.nearest_places(table([]), 2).collect() == []
    assert markets.nearest_places(table([(1, [0.0])]), 2).collect() == []
    assert [tuple(r) for r in markets.nearest_places(table([(1, [0.0]), (2, [3.0])]), 2).orderBy("region_id").collect()] == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]


def plain_seasons(rows):
    by_metro, found = defaultdict(list), defaultdict(list)
    for r in rows:
        if r.period_begin is not None:
            by_metro[r.region_id].append(r)
    for own in by_metro.values():
        first, last = min(r.period_begin for r in own), max(r.period_begin for r in own)
        for r in own:
            low, high = r.period_begin - 182 * DAY, r.period_begin + 175 * DAY
            if low < first or high > last:
                continue
            around = [x for x in own if low <= x.period_begin <= high]
            ratio = []
            for c in ("avg_median_sale_price", "avg_homes_sold"):
                level = mean(x[c] for x in around)
                ratio.append(float(r[c]) / level if r[c] is not None and level else None)
            found[r.state_name, r.period_begin.month].append(ratio)
    return [(state, month, len(x), mean(a for a, _ in x), mean(b for _, b in x)) for (state, month), x in found.items()]


def test_seasonal_pattern(spark, report):
    folder, rows = report
    want = plain_seasons(rows)
    assert_same_rows(rows_of_spark(jobs.seasonal_pattern(spark, folder)), want, rel=1e-6)


def test_a_steady_rise_has_no_seasons(spark):
    start = dt.datetime(2020, 1, 6)
    # Two years of invented weeks, some missing; only weeks with a whole year around them count.
    rows = [(1, "X", start + 7 * i * DAY, 100.0 + i, 5.0) for i in range(104) if i % 9]
    table = spark.createDataFrame(rows, "region_id long, state_name string, period_begin timestamp_ntz, avg_median_sale_price double, avg_homes_sold double")
    found = markets.seasonal_pattern(table).collect()
    first, last = rows[0][2], rows[-1][2]
    assert sum(r.weeks for r in found) == sum(first <= r[2] - 182 * DAY and r[2] + 175 * DAY <= last for r in rows)
    assert all(r.sales_index == pytest.approx(1) and r.price_index == pytest.approx(1, abs=0.02) for r in found)
