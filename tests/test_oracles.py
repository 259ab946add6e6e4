"""Each query with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from hearth.operators import reports, staging, star
from hearth.plans import jobs

CASES = {
    "standardize": staging.STAGED_ROWS_SQL,
    "parse_region": staging.REGION_NAME_PARTS_SQL,
    "clean": staging.CLEANED_ROWS_SQL,
    "dedup_collisions": staging.DEDUP_COLLISIONS_SQL,
    "dim_region": star.DIM_REGION_SQL,
    "dim_region_type": star.DIM_REGION_TYPE_SQL,
    "dim_state": star.DIM_STATE_SQL,
    "fact": star.FACT_SQL,
    "star_join": star.STAR_JOIN_SQL,
    "peak_report_1w": reports.peak_report_sql("1 weeks"),
    "peak_report_4w": reports.peak_report_sql("4 weeks"),
    "peak_report_12w": reports.peak_report_sql("12 weeks"),
    "average_report_1w": reports.AVERAGE_REPORT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, tables, scale, name):
    folder = os.path.join(tables, scale)
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_duck(duck(folder), CASES[name])
    assert_same_rows(got, want)
