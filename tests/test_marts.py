"""What the star schema stores of the cleaned table, and which rows that keeps."""

from datetime import datetime

from hearth.operators import staging
from hearth.operators.staging import clean, clean_lake, standardize
from hearth.plans.marts import checkpointed_star
from hearth.schema import FEED_COLUMNS, FEED_SCHEMA, STATES_SCHEMA


def _lake(spark, *changes):
    """Made-up stored rows that differ in the given columns only."""
    row = dict.fromkeys(FEED_COLUMNS) | {"period_begin": datetime(2024, 1, 1), "region_name": "A, CA", "region_id": 1, "active_listings": 5, "last_updated": datetime(2024, 2, 1)}
    return spark.createDataFrame([tuple((row | c)[name] for name in FEED_COLUMNS) for c in changes], FEED_SCHEMA)


def test_metrics_are_stored_as_the_lake_has_them(spark):
    star = checkpointed_star(_lake(spark, {"median_sale_price": 1.5}), spark.createDataFrame([], STATES_SCHEMA))
    assert dict(star.clean.dtypes)["median_sale_price"] == "decimal(38,9)"
    assert "decimal" not in str(spark.read.parquet(*star.clean.inputFiles()).dtypes)


def test_rows_that_tie_are_told_apart_by_their_decimals(spark):
    # The first two have the same price to nine places, so the smaller yearly change decides; NaN counts as missing.
    lake = _lake(
        spark,
        {"median_sale_price": 1.0000000001, "median_sale_price_yoy": 3.0},
        {"median_sale_price": 1.0000000002, "median_sale_price_yoy": 2.0},
        {"median_sale_price": float("nan"), "median_sale_price_yoy": 1.0},
        {"region_id": 2, "median_sale_price": 0.5},
        {"last_updated": None, "median_sale_price": 0.5},
        {"active_listings": 6, "median_sale_price": 9.0},
    )
    states = spark.createDataFrame([], STATES_SCHEMA)
    found = clean_lake(lake, states)
    assert sorted((float(r.median_sale_price), r.active_listings, r.median_sale_price_yoy) for r in found.collect()) == [(1.0, 5, 2), (9.0, 6, None)]
    assert found.exceptAll(clean(standardize(lake), states)).isEmpty()


def test_only_rows_that_share_their_key_are_compared(spark, monkeypatch):
    compared, first = [], staging._first_rows
    monkeypatch.setattr(staging, "_first_rows", lambda rows, keys: compared.append(rows.count()) or first(rows, keys))
    # NULL is equal to NULL in a key: the first two rows share theirs, the others have their own.
    lake = _lake(spark, {}, {"region_id": 2}, {"active_listings": 6}, {"active_listings": 7, "duration": "4 weeks"}, {"active_listings": 7})
    states = spark.createDataFrame([], STATES_SCHEMA)
    found, want = checkpointed_star(lake, states).clean, clean(standardize(lake), states)
    assert compared == [2]
    assert found.count() == 4 and found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
