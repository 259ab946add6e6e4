"""The price index against a least-squares fit with one unknown for each metro and week."""

import datetime as dt
import os
from collections import defaultdict
from math import exp, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.operators.price_index import state_price_index
from hearth.plans import jobs


def plain(rows):
    states = defaultdict(list)
    for r in rows:
        if r.region_id is not None and r.period_begin is not None and (r.avg_median_sale_price or 0) > 0:
            states[r.state_name].append((r.region_id, r.period_begin, log(r.avg_median_sale_price)))
    out = {}
    for state, own in states.items():
        regions, weeks = sorted({r for r, _, _ in own}), sorted({w for _, w, _ in own})
        unknown = np.zeros((len(own), len(regions) + len(weeks)))
        for i, (region, week, _) in enumerate(own):
            unknown[i, [regions.index(region), len(regions) + weeks.index(week)]] = 1
        fit = np.linalg.lstsq(unknown, [y for *_, y in own])[0][len(regions) :]
        linked = {weeks[0]}
        while more := {w for r, w, _ in own if r in {r for r, w, _ in own if w in linked}} - linked:
            linked |= more
        for week, effect in zip(weeks, fit):
            out[state, week] = (len({r for r, w, _ in own if w == week}), 100 * exp(effect - fit[0]) if week in linked else None)
    return out


def found(table):
    return {(r.state_name, r.period_begin): (r.metros, r.price_index) for r in state_price_index(table).collect()}


def assert_same(got, want):
    assert got.keys() == want.keys()
    for key, (metros, index) in want.items():
        assert got[key] == (metros, None if index is None else pytest.approx(index, rel=1e-6))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_index_of_stored_metros(spark, tables, scale):
    report = jobs.metro_report_by_id(spark, os.path.join(tables, scale)).cache()
    got = found(report)
    assert_same(got, plain(report.collect()))
    metro = report.agg(F.min("region_id")).first()[0]
    price = F.col("avg_median_sale_price").cast("double") * F.when(F.col("region_id") == metro, 3.0).otherwise(1.0)
    assert_same(found(report.withColumn("avg_median_sale_price", price)), got)


def test_weeks_apart_have_no_index(spark):
    week = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(weeks=n)
    # Invented prices: metro 3 shares no week with the others, metro 2 links weeks 1 and 2, and one price repeats.
    rows = [("A", 1, week(0), 10.0), ("A", 1, week(1), 20.0), ("A", 2, week(1), 5.0), ("A", 2, week(1), 6.0), ("A", 2, week(2), 7.0), ("A", 3, week(3), 9.0)]
    rows += [(None, 4, week(1), 8.0), (None, 4, week(2), 4.0), ("B", 5, week(0), 0.0), ("B", None, week(0), 1.0), ("B", 5, None, 1.0)]
    table = spark.createDataFrame(rows, "state_name string, region_id long, period_begin timestamp_ntz, avg_median_sale_price double")
    got = found(table)
    assert_same(got, plain(table.collect()))
    assert got["A", week(3)] == (1, None) and got[None, week(2)] == (1, pytest.approx(50))
    assert found(table.limit(0)) == {}
