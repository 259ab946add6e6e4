"""Weekly series without gaps, for trend lines and models that need a value for every week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK_SECONDS = 7 * 86_400
MEASURES = {
    "sale_price": "avg_median_sale_price",
    "sale_ppsf": "avg_median_sale_ppsf",
    "homes_sold": "avg_homes_sold",
    "active_listings": "avg_active_listings",
    "days_on_market": "avg_median_days_on_market",
}


def _between_neighbours(measure: str) -> Column:
    """The measure, or where it is missing the value on the line between its nearest ones before and after."""
    region = Window.partitionBy("region_id").orderBy("at")
    known = F.when(F.col(measure).isNotNull(), F.struct("at", F.col(measure).alias("value")))
    before = F.last(known, ignorenulls=True).over(region.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first(known, ignorenulls=True).over(region.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # Where the measure is known both neighbours are the row itself, and the first value counts.
    part = F.try_divide(F.col("at") - before["at"], after["at"] - before["at"])
    return F.coalesce(F.col(measure), before["value"] + (after["value"] - before["value"]) * part)


def complete_weekly_series(report: DataFrame) -> DataFrame:
    """One row for every week of each region, from its first to its last in the weekly report by id.

    `reported` tells weeks of the report from added ones.  Missing values lie on a straight line between the region's
    nearest ones; before a measure's first value and after its last it stays NULL.  Weeks that don't
    follow the others in steps of seven days get no row, but their values count as neighbours.
    A region's window holds its weeks only, so it doesn't grow with the number of regions."""
    weeks = report.where("region_id IS NOT NULL AND period_begin IS NOT NULL")
    weeks = weeks.groupBy("region_id", F.unix_seconds(F.col("period_begin").cast("timestamp")).alias("at")).agg(*[F.avg(F.col(c).cast("double")).alias(name) for name, c in MEASURES.items()])
    every = weeks.groupBy("region_id").agg(F.sequence(F.min("at"), F.max("at"), F.lit(WEEK_SECONDS)).alias("steps"))
    every = every.select("region_id", F.explode("steps").alias("at"), F.lit(True).alias("due"))
    rows = weeks.withColumn("reported", F.lit(True)).join(every, ["region_id", "at"], "full")
    filled = rows.select("region_id", "at", "due", F.coalesce("reported", F.lit(False)).alias("reported"), *[_between_neighbours(m).alias(m) for m in MEASURES])
    return filled.where("due").select("region_id", F.timestamp_seconds("at").cast("timestamp_ntz").alias("period_begin"), "reported", *MEASURES)
