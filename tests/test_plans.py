"""Plan checks: no Python in the hot path, no Cartesian products, filters reach the scan."""

import os

import pytest

from hearth.operators import reports
from hearth.plans import jobs
from hearth.sources.lake import read_lake


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean", "star_join", "average_report_frame", "read_feed", "new_records", "trend_direction", "coverage_gaps",
     "exact_duplicates", "top_regions_by_measure", "price_trend_slope"],
)
def test_no_python_or_cartesian(spark, tables, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(tables, "sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, (name, forbidden)


def test_report_filters_reach_the_scan(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    joined = jobs.star_of(spark, folder).joined()
    plan = _plan(reports.average_report(joined, "1 weeks"))
    assert "PushedFilters: [IsNotNull(duration), EqualTo(duration,1 weeks)" in plan


def test_lake_reads_only_needed_columns(spark, tables):
    lake = read_lake(spark, os.path.join(tables, "sf0.001", "market_history.parquet"))
    plan = _plan(lake.select("region_id").where("duration = '4 weeks'"))
    assert "ReadSchema: struct<region_id:bigint,duration:string>" in plan
