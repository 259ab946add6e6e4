"""Hand-made rows for the cleaning, star-schema and report rules, with exact expected values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hearth.operators import reports
from hearth.plans.marts import build_star
from hearth.schema import FEED_COLUMNS, FEED_SCHEMA, STATES_SCHEMA

UTC = dt.timezone.utc
LOADED = dt.datetime(2024, 1, 10, tzinfo=UTC)

# Made-up regions for the test: (id, packed name, listings, price, price-drop share, type, window weeks).
ROWS = [
    (101, "Alpha, CA metro area", 100, 500000.0, 0.05, "metro", 1),
    (102, "Alpha, CA metro area", 100, 900000.0, 0.09, "metro", 1),
    (103, "Alpha, CA metro area", 201, 700000.0, 0.123456789, "metro", 1),
    (104, "Beta, MO-KS metro area", 50, None, 0.02, "metro", 1),
    (105, "Gamma, PR metro area", 30, 200000.0, 0.01, "metro", 1),
    (106, "All Metros", 999, 400000.0, 0.03, "metro", 1),
    (107, "Delta, TX metro area", None, 300000.0, 0.04, "metro", 1),
    (201, "Echo County, TX", 10, 250000.0, 0.0, "county", 1),
    (101, "Alpha, CA metro area", 400, 510000.0, 0.06, "metro", 4),
    (101, "Alpha, CA metro area", 1200, 520000.0, 0.07, "metro", 12),
    (108, "Foxtrot,", 5, 100000.0, None, "metro", 1),
    (202, "Golf, Hotel, AK", 7, 150000.0, 0.0, "county", 1),
]

# Made-up lookup rows for the test.
STATES = [
    ("CA", "California", "West", "Pacific"),
    ("MO", "Missouri", "Midwest", "West North Central"),
    ("TX", "Texas", "South", "West South Central"),
    ("AK", "Alaska", "West", "Pacific"),
]


def _lake(spark):
    begin = dt.datetime(2024, 1, 1, tzinfo=UTC)
    out = []
    for rid, name, active, price, drops, kind, weeks in ROWS:
        row = dict.fromkeys(FEED_COLUMNS)
        row.update(
            period_begin=begin,
            period_end=begin + dt.timedelta(days=7 * weeks - 1) if weeks == 1 else begin + dt.timedelta(days=7 * weeks - 4),
            region_type=kind,
            region_type_id=2 if kind == "metro" else 1,
            region_name=name,
            region_id=rid,
            duration=f"{weeks} weeks",
            active_listings=active,
            median_sale_price=price,
            percent_active_listings_with_price_drops=drops,
            last_updated=LOADED,
        )
        out.append(tuple(row[c] for c in FEED_COLUMNS))
    return spark.createDataFrame(out, FEED_SCHEMA)


@pytest.fixture()
def model(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return build_star(_lake(spark), spark.createDataFrame(STATES, STATES_SCHEMA))


def test_stage_counts(model):
    assert model.clean.count() == 9
    assert model.fact.count() == 9
    assert model.fact.select("unique_id").distinct().count() == 7
    assert model.dim_region.count() == 7
    assert model.dim_region_type.count() == 2
    assert model.dim_state.count() == 6


def test_parsed_codes_and_survivor(model):
    codes = {r["region_id"]: r["state_code"] for r in model.clean.collect()}
    assert codes[104] == "MO" and codes[108] == "" and codes[202] == "Ho" and codes[105] == "PR"
    assert 102 not in codes and 106 not in codes and 107 not in codes


def test_surrogate_key(model):
    ids = {r["unique_id"] for r in model.fact.where("region_id = 101").collect()}
    assert ids == {"a74c7208034e50eb030b4c0feb347b3d"}


def test_average_report_values(model):
    report = reports.average_report(model.joined(), "1 weeks").collect()
    got = {(r["state_name"], r["region_name"]): r for r in report}
    alpha = got[("California", "Alpha")]
    assert alpha["count_regions"] == 2
    assert alpha["avg_median_sale_price"] == Decimal("600000.000000000")
    assert alpha["avg_active_listings"] == 150.5
    assert alpha["avg_active_listings_with_price_drops"] == Decimal("8.672839500")
    beta = got[("Missouri", "Beta")]
    assert beta["avg_median_sale_price"] is None and beta["avg_active_listings_with_price_drops"] == Decimal("2.000000000")
    assert got[(None, "Foxtrot")]["avg_active_listings_with_price_drops"] is None
    assert got[(None, "Gamma")]["avg_median_sale_price"] == Decimal("200000.000000000")
    assert len(report) == 4


def test_peak_report_values(model):
    peaks = {
        label: {(r["state_name"], r["region_name"]): r for r in reports.peak_report(model.joined(), label).collect()}
        for label in ("1 weeks", "4 weeks", "12 weeks")
    }
    alpha = peaks["1 weeks"][("California", "Alpha")]
    assert alpha["max_median_sale_price"] == Decimal("700000.000000000")
    assert alpha["max_active_listings_with_price_drops"] == Decimal("12.345678900")
    assert peaks["4 weeks"][("California", "Alpha")]["max_active_listings"] == 400
    assert peaks["12 weeks"][("California", "Alpha")]["max_active_listings_with_price_drops"] == Decimal("7.000000000")


def test_renamed_region_fans_out(spark, model):
    renamed = _lake(spark).where("region_id = 101 AND duration = '1 weeks'").withColumns({
        "region_name": F.lit("Alpha City, CA metro area"),
        "period_begin": F.col("period_begin") + F.expr("INTERVAL 7 DAYS"),
        "period_end": F.col("period_end") + F.expr("INTERVAL 7 DAYS"),
    })
    lake = _lake(spark).unionByName(renamed)
    star = build_star(lake, spark.createDataFrame(STATES, STATES_SCHEMA))
    names = {r["region_name"] for r in star.dim_region.where("region_id = 101").collect()}
    assert names == {"Alpha", "Alpha City"}
    weekly = reports.average_report(star.joined(), "1 weeks").where("state_name = 'California'").collect()
    assert sorted((r["period_begin"].day, r["region_name"]) for r in weekly) == [
        (1, "Alpha"), (1, "Alpha City"), (8, "Alpha"), (8, "Alpha City")
    ]
