"""Completed weekly series against plain Python over the same report."""

import datetime as dt
import os
from collections import defaultdict
from statistics import fmean

import pytest

from compare import assert_same_rows, rows_of_spark
from hearth.operators import series
from hearth.plans import jobs

WEEK = dt.timedelta(days=7)


def plain(rows):
    found = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r.region_id is not None and r.period_begin is not None:
            found[r.region_id][r.period_begin].append(r)
    out = []
    for region, weeks in found.items():
        values = {name: {at: fmean(x) for at, own in weeks.items() if (x := [float(r[c]) for r in own if r[c] is not None])} for name, c in series.MEASURES.items()}
        at = min(weeks)
        while at <= max(weeks):
            row = [region, at, at in weeks]
            for known in values.values():
                before, after = max((t for t in known if t <= at), default=None), min((t for t in known if t >= at), default=None)
                if before is None or after is None:
                    row.append(None)
                else:
                    part = (at - before) / (after - before) if after > before else 0
                    row.append(known[before] + (known[after] - known[before]) * part)
            out.append(tuple(row))
            at += WEEK
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_series_of_stored_metros(spark, tables, scale):
    folder = os.path.join(tables, scale)
    want = plain(jobs.metro_report_by_id(spark, folder).collect())
    assert not all(r[2] for r in want)
    assert_same_rows(rows_of_spark(jobs.complete_weekly_series(spark, folder)), want)


def test_gaps_and_weeks_out_of_step(spark):
    start = dt.datetime(2024, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    # Invented prices; day 10 is out of step, and the last week has none.
    rows = [(1, day(0), 10.0), (1, day(10), 20.0), (1, day(28), 38.0), (1, day(28), 40.0), (1, day(35), None), (2, day(3), None), (None, day(0), 1.0), (3, None, 1.0)]
    table = spark.createDataFrame(rows, "region_id long, period_begin timestamp_ntz, avg_median_sale_price double")
    for c in series.MEASURES.values():
        table = table if c in table.columns else table.selectExpr("*", f"CAST(NULL AS DOUBLE) AS {c}")
    found = sorted((r.region_id, (r.period_begin - start).days, r.reported, r.sale_price and round(r.sale_price, 6)) for r in series.complete_weekly_series(table).collect())
    slope = 19 / 18
    assert found == [(1, 0, True, 10.0), (1, 7, False, 17.0), (1, 14, False, round(20 + 4 * slope, 6)), (1, 21, False, round(20 + 11 * slope, 6)), (1, 28, True, 39.0), (1, 35, True, None), (2, 3, True, None)]
