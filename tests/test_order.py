"""Dimensions and reports come in their presentation order."""

import datetime as dt

import pytest

from hearth.operators import reports, star
from hearth.schema import REPORT_KEY


@pytest.mark.parametrize(
    "build,columns,ordered_by",
    [
        (star.dim_region, "region_id long, region_name string", 1),
        (star.dim_region_type, "region_type_id long, region_type string", 1),
        (star.dim_state, "state_code string, state_name string, region string, division string", 0),
    ],
)
def test_dimensions(spark, build, columns, ordered_by):
    names = ["b", None, "É", "a", "B", "c"]
    width = columns.count(",") + 1
    rows = [tuple(name if i == ordered_by else (n if "long" in columns else str(n)) for i in range(width)) for n, name in enumerate(names)]
    clean = spark.createDataFrame(rows, columns).repartition(4)
    assert [r[ordered_by] for r in build(clean, ordered=True).collect()] == [None, "B", "a", "b", "c", "É"]


def report(spark, rows, measure):
    """Rows of (period, metro, measure) with the other keys alike."""
    day = lambda d: d and dt.datetime(2024, 1, d)
    full = [(day(p), day(p), "S", "metro", name, "1 weeks", value) for p, name, value in rows]
    keys = ", ".join(f"{c} {'timestamp_ntz' if c.startswith('period') else 'string'}" for c in REPORT_KEY)
    return spark.createDataFrame(full, f"{keys}, {measure} double").repartition(4)


def test_peak_reports_begin_with_the_highest_price(spark):
    rows = [(1, "b", 5.0), (2, "a", None), (3, "a", 9.0), (1, "a", 5.0), (None, "z", 5.0)]
    found = report(spark, rows, "max_median_sale_price").orderBy(*reports.peak_order()).collect()
    assert [(r.max_median_sale_price, r.region_name) for r in found] == [(9.0, "a"), (5.0, "z"), (5.0, "a"), (5.0, "b"), (None, "a")]


def test_the_average_report_begins_with_the_newest_week(spark):
    rows = [(1, "b", 5.0), (None, "a", 1.0), (3, None, 9.0), (3, "a", 5.0), (1, "a", 5.0)]
    found = report(spark, rows, "avg_median_sale_price").orderBy(*reports.average_order()).collect()
    assert [(r.period_begin and r.period_begin.day, r.region_name) for r in found] == [(3, None), (3, "a"), (1, "a"), (1, "b"), (None, "a")]
