"""Loads whatever a file's age, time zone or content; and the reports by id and of supply and demand."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from hearth.operators import ingest, reports
from hearth.plans import jobs
from hearth.schema import FEED_COLUMNS, FEED_SCHEMA
from hearth.streaming.ingest_stream import ingest_stream


def feed_line(region_id, week="2026-03-02"):
    values = {"period_begin": week, "period_end": "2026-03-08", "region_id": str(region_id), "duration": '"1 weeks"'}
    return "\t".join(values.get(c, "") for c in FEED_COLUMNS)


def land(folder, name, region_id, age_days=0):
    """A made-up feed file with one row, landed `age_days` ago."""
    path = folder / name
    path.write_text("\t".join(c.upper() for c in FEED_COLUMNS) + "\n" + feed_line(region_id) + "\n")
    os.utime(path, (time.time() - 86400 * age_days,) * 2)


def test_old_files_load_and_streams_keep_apart(spark, tmp_path):
    landing, other = tmp_path / "landing", tmp_path / "other"
    landing.mkdir(), other.mkdir()
    lake = str(tmp_path / "lake")
    land(landing, "new.tsv", 1)
    ingest_stream(spark, str(landing), lake, str(tmp_path / "first"))
    land(landing, "late.tsv", 2, age_days=40)
    again = ingest_stream(spark, str(landing), lake, str(tmp_path / "first"))
    assert sorted(r.region_id for r in again.collect()) == [1, 2]
    land(other, "other.tsv", 3)
    assert [r.region_id for r in ingest_stream(spark, str(other), lake, str(tmp_path / "second")).collect()] == [3]
    assert sorted(r.region_id for r in ingest.read_loads(spark, lake).collect()) == [1, 2, 3]


def test_stored_keys_are_found_in_any_local_time_zone(spark, monkeypatch):
    row = spark.range(1).select(F.timestamp_seconds(F.lit(1761436800)).alias("period_end"), F.col("id").alias("region_id"), F.lit("1 weeks").alias("duration"))
    row = row.select(*[F.col(f.name).cast(f.dataType) if f.name in row.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA]).withColumn("period_begin", F.col("period_end"))
    monkeypatch.setenv("TZ", "Europe/London")
    time.tzset()
    try:
        assert ingest.new_records(row, row).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_file_with_only_a_header_is_counted(spark):
    files = spark.createDataFrame([("a",), ("a",), ("b",)], "file_name string")
    rows = files.where("file_name = 'a'")
    assert sorted(map(tuple, ingest.load_counts(files, rows, rows.limit(1)).collect())) == [("a", 2, 1), ("b", 0, 0)]


def test_balance_and_its_change(spark):
    now, year_ago = dt.datetime(2026, 3, 2), dt.datetime(2025, 3, 3)
    rows = [(now, "S", "A", 6.0, 2.0), (now, "S", "A", 2.0, 2.0), (now, "S", "A", 9.0, None), (year_ago, "S", "A", 3.0, 2.0), (now, None, "B", 1.0, 0.0), (None, None, "B", 4.0, 2.0)]
    star = spark.createDataFrame(rows, "period_begin timestamp_ntz, state_name string, region_name string, adj_avg_new_listings double, adj_avg_homes_sold double")
    star = star.withColumns({"duration": F.lit("1 weeks"), "region_type": F.lit("metro")})
    found = {(r.period_begin, r.region_name): (r.new_listings, r.homes_sold, r.balance, r.balance_yoy) for r in reports.supply_demand_balance(star).collect()}
    assert found == {(now, "A"): (4.0, 2.0, 2.0, 0.5), (year_ago, "A"): (3.0, 2.0, 1.5, None), (now, "B"): (1.0, 0.0, None, None), (None, "B"): (4.0, 2.0, 2.0, None)}


def test_metros_by_id(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    by_id = jobs.metro_report_by_id(spark, folder)
    assert by_id.columns[:6] == ["period_begin", "period_end", "region_id", "region_name", "state_name", "count_rows"]
    rows = by_id.collect()
    assert len({(r.period_begin, r.period_end, r.region_id) for r in rows}) == len(rows)
    week = [r for r in rows if r.period_begin == max(x.period_begin for x in rows if x.period_begin)]
    assert len({(r.state_name, r.region_name) for r in week}) < len(week)
