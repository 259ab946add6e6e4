"""Markets beside others and beside themselves: comparable metros, and the pattern of a year.

Both read the weekly metro report by region id."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.sources.tables import materialize

PROFILE = ["avg_median_sale_price", "avg_median_sale_ppsf", "avg_homes_sold", "avg_active_listings", "avg_median_days_on_market"]
#: Markets that are compared at once, on average, until halving space MOST_HALVINGS times makes no more cells.
CELL, MOST_HALVINGS = 256, 12
SECONDS_PER_DAY = 86_400


def _seconds(column: str) -> Column:
    return F.unix_seconds(F.col(column).cast("timestamp"))


def market_profiles(report: DataFrame) -> DataFrame:
    """(region_id, place): each market's five means, in standard deviations from that of all markets.

    Only markets with all five have a place.  A measure that is the same everywhere counts as 0."""
    means = report.groupBy("region_id").agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in PROFILE]).dropna(subset=PROFILE)
    means = materialize(means, "market_means")
    (of_all,) = means.agg(*[f(c).alias(f"{c}_{name}") for c in PROFILE for name, f in (("mean", F.avg), ("deviation", F.stddev_pop))]).collect()
    place = [(F.col(c) - of_all[f"{c}_mean"]) / of_all[f"{c}_deviation"] if of_all[f"{c}_deviation"] else F.lit(0.0) for c in PROFILE]
    return means.select("region_id", F.array(*place).alias("place"))


def _distance(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x))


def _outside(place: Column, low: Column, high: Column) -> Column:
    """How far a place is from a box at least."""
    beyond = F.zip_with(F.zip_with(low, place, lambda a, x: a - x), F.zip_with(place, high, lambda x, b: x - b), lambda a, b: F.greatest(a, b, F.lit(0.0)))
    return F.sqrt(F.aggregate(beyond, F.lit(0.0), lambda total, x: total + x * x))


def _nearest(place: Column, members: Column, k: int) -> Column:
    """The k nearest regions of a cell, as (distance, region_id), ties to the smaller id."""
    each = F.transform(members, lambda m: F.transform(m.ids, lambda i: F.struct(_distance(place, m.place).alias("distance"), i.alias("region_id"))))
    return F.slice(F.array_sort(F.flatten(each)), 1, k)


def nearest_places(places: DataFrame, k: int, cell: int = CELL) -> DataFrame:
    """The k nearest others of each region, exactly: region_id, peer_rank, peer_region_id and distance.

    places has region_id and place (numbers, as many for each).  Space is halved until its cells hold about `cell` places.
    The own cell bounds how far the k nearest can be; only cells that reach into that distance are searched as well.
    Regions at the same place are one candidate with the k + 1 smallest of their ids, the most that can count."""
    want = k + 1  # a region finds itself
    by_id = F.slice(F.sort_array("every"), 1, want)
    points = materialize(places.groupBy("place").agg(F.collect_list("region_id").alias("every")).select("place", by_id.alias("ids"), F.lit(1).alias("cell")), "places")
    count, width = points.agg(F.count(F.lit(1)), F.max(F.size("place"))).first()
    for level in range(min(MOST_HALVINGS, ceil(log2(max(1, count / cell))))):
        side = F.col("place")[level % width]
        middle = points.groupBy("cell").agg(F.percentile_approx(side, 0.5).alias("middle"))
        points = points.join(middle, "cell").select("place", "ids", (F.col("cell") * 2 + (side > F.col("middle")).cast("int")).alias("cell"))
    points = materialize(points, "cells")
    corner = lambda f: F.array(*[f(F.col("place")[i]) for i in range(width or 0)])
    cells = materialize(points.groupBy("cell").agg(F.collect_list(F.struct("place", "ids")).alias("members"), corner(F.min).alias("low"), corner(F.max).alias("high")), "members")
    own = points.join(cells.select("cell", "members"), "cell").select("place", "cell", _nearest(F.col("place"), F.col("members"), want).alias("found"))
    reach = F.when(F.size("found") == want, F.element_at("found", -1).distance).otherwise(float("inf"))
    own = materialize(own.withColumn("reach", reach), "own_cells")
    # At most 2 ** MOST_HALVINGS boxes of a few numbers each, so every task can have them.
    boxes = cells.select(F.col("cell").alias("other"), "low", "high")
    others = own.join(F.broadcast(boxes), (F.col("cell") != F.col("other")) & (_outside(F.col("place"), F.col("low"), F.col("high")) <= F.col("reach")))
    others = others.select("place", "other").join(cells.select(F.col("cell").alias("other"), "members"), "other").select("place", _nearest(F.col("place"), F.col("members"), want).alias("found"))
    merged = own.select("place", "found").unionByName(others).groupBy("place").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, want).alias("found"))
    peers = F.slice(F.filter("found", lambda x: x.region_id != F.col("region_id")), 1, k)
    return places.join(merged, "place").select("region_id", F.posexplode(peers)).select("region_id", (F.col("pos") + 1).alias("peer_rank"), F.col("col.region_id").alias("peer_region_id"), F.col("col.distance").alias("distance"))


def listing_changes(report: DataFrame) -> DataFrame:
    """(region_id, change): active listings of the newest week against those 364 days earlier, one row for each region."""
    newest = report.agg(F.max(_seconds("period_begin"))).first()[0]
    week = lambda at: F.avg(F.when(_seconds("period_begin") == at, F.col("avg_active_listings")))
    now, before = week(newest), week((newest or 0) - 364 * SECONDS_PER_DAY)
    return report.groupBy("region_id").agg((F.try_divide(now, before) - 1).alias("change"))


def comparable_markets(report: DataFrame, k: int = 5) -> DataFrame:
    """Each metro's k most similar metros by price, sales, listings and speed of sale, and how the active
    listings of both changed within a year.  A metro that can't be compared has one row without a peer."""
    report = report.where("region_id IS NOT NULL")
    changes = materialize(listing_changes(report), "listing_changes")
    peers = nearest_places(market_profiles(report), k)
    of_peer = changes.select(F.col("region_id").alias("peer_region_id"), F.col("change").alias("peer_listings_change"))
    return changes.join(peers, "region_id", "left").join(of_peer, "peer_region_id", "left").select("region_id", "peer_rank", "peer_region_id", "distance", F.col("change").alias("listings_change"), "peer_listings_change")


def seasonal_pattern(report: DataFrame) -> DataFrame:
    """Per state and calendar month: how far sale prices and sales run above or below their level of a year.

    A week is held against the mean of the 52 weeks around it (182 days before to 175 after), so a year's rise or
    fall cancels out.  Weeks without a whole year around them only count for others.  A region's
    window holds one row a week, so it doesn't grow with the number of regions."""
    weeks = report.where("region_id IS NOT NULL AND period_begin IS NOT NULL").withColumn("at", _seconds("period_begin"))
    region = Window.partitionBy("region_id")
    year = region.orderBy("at").rangeBetween(-182 * SECONDS_PER_DAY, 175 * SECONDS_PER_DAY)
    value = {"price_index": F.col("avg_median_sale_price").cast("double"), "sales_index": F.col("avg_homes_sold").cast("double")}
    ratios = {name: F.try_divide(x, F.avg(x).over(year)) for name, x in value.items()}
    inside = (F.col("at") - 182 * SECONDS_PER_DAY >= F.min("at").over(region)) & (F.col("at") + 175 * SECONDS_PER_DAY <= F.max("at").over(region))
    rated = weeks.select("state_name", F.month("period_begin").alias("month"), inside.alias("inside"), *[x.alias(name) for name, x in ratios.items()]).where("inside")
    return rated.groupBy("state_name", "month").agg(F.count(F.lit(1)).alias("weeks"), *[F.avg(name).alias(name) for name in ratios])
