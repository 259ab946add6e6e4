"""The four stored reports: peak values per window length and the weekly averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.columns import percent
from hearth.schema import DECIMAL, REPORT_KEY

# Window lengths of the three peak reports, as the feed labels them.
WINDOW_LABELS = {"1w": "1 weeks", "4w": "4 weeks", "12w": "12 weeks"}


def slice_market(star: DataFrame, duration: str, region_type: str = "metro") -> DataFrame:
    """Rows of one window length and region type, compared case-sensitively."""
    return star.where((F.col("duration") == duration) & (F.col("region_type") == region_type))


def peak_report(star: DataFrame, duration: str) -> DataFrame:
    """Per period, state and metro name: the highest price, sales, listings and price-drop share."""
    return (
        slice_market(star, duration)
        .groupBy(*REPORT_KEY)
        .agg(
            F.max("median_sale_price").alias("max_median_sale_price"),
            F.max("adj_avg_homes_sold").alias("max_avg_homes_sold"),
            F.max("active_listings").alias("max_active_listings"),
            percent(F.max("pct_active_listings_with_price_drops")).alias(
                "max_active_listings_with_price_drops"
            ),
        )
    )


def _mean(c: str):
    return F.avg(c).cast(DECIMAL)


def average_report(star: DataFrame, duration: str = "1 weeks", key: list[str] = REPORT_KEY) -> DataFrame:
    """Per period, state and metro name: joined row count and six unweighted means.

    Decimal means are rounded half up to nine places; the price-drop share is rounded
    before it is scaled to a percentage."""
    return (
        slice_market(star, duration)
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("count_regions"),
            _mean("median_sale_price").alias("avg_median_sale_price"),
            _mean("median_sale_ppsf").alias("avg_median_sale_ppsf"),
            F.avg("active_listings").cast("double").alias("avg_active_listings"),
            percent(_mean("pct_active_listings_with_price_drops")).alias(
                "avg_active_listings_with_price_drops"
            ),
            _mean("median_days_on_market").alias("avg_median_days_on_market"),
            _mean("adj_avg_homes_sold").alias("avg_homes_sold"),
        )
    )


def metro_report_by_id(clean: DataFrame) -> DataFrame:
    """The weekly average report with metros told apart by id instead of name.

    Each row carries the name and state of the group's newest row.  `clean` must be
    deduplicated with the region id among its keys, or namesakes with equal listings merge."""
    newest = F.struct(
        F.coalesce(-F.unix_micros(F.col("last_updated").cast("timestamp")), F.lit(2**63 - 1)),
        F.col("region_name").isNull(), F.col("region_name"), F.col("state_name").isNull(), F.col("state_name"),
    )
    key = ["period_begin", "period_end", "region_id"]
    means = average_report(clean, key=key)
    names = slice_market(clean, "1 weeks").groupBy(*key).agg(F.min(newest).alias("_newest"))
    same = [means[c].eqNullSafe(names[c]) for c in key]
    return means.join(names, same).select(
        *[means[c] for c in key],
        "_newest.region_name",
        "_newest.state_name",
        F.col("count_regions").alias("count_rows"),
        *[c for c in means.columns if c.startswith("avg_")],
    )


def supply_demand_balance(star: DataFrame) -> DataFrame:
    """Weekly new listings per home sold of each metro, and the change against 52 weeks earlier."""
    both = F.col("adj_avg_new_listings").isNotNull() & F.col("adj_avg_homes_sold").isNotNull()
    mean = lambda c: F.avg(F.when(both, F.col(c))).cast("double")
    weekly = slice_market(star, "1 weeks").groupBy("period_begin", "state_name", "region_name").agg(
        mean("adj_avg_new_listings").alias("new_listings"), mean("adj_avg_homes_sold").alias("homes_sold")
    ).withColumn("balance", F.try_divide("new_listings", "homes_sold"))
    before = weekly.select((F.col("period_begin") + F.expr("INTERVAL 364 DAYS")).alias("_then"), F.col("state_name").alias("_state"), F.col("region_name").alias("_region"), F.col("balance").alias("_balance"))
    same = (F.col("period_begin") == F.col("_then")) & F.col("state_name").eqNullSafe(F.col("_state")) & F.col("region_name").eqNullSafe(F.col("_region"))
    return weekly.join(before, same, "left").select(
        "period_begin", "state_name", "region_name", "new_listings", "homes_sold", "balance", (F.col("balance") - F.col("_balance")).alias("balance_yoy")
    )


def peak_order() -> list:
    """Presentation order of the peak reports: highest sale price first, NULLs last."""
    return [F.col("max_median_sale_price").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in REPORT_KEY]


def average_order() -> list:
    """Presentation order of the weekly average report: newest period first."""
    return [F.col("period_begin").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in REPORT_KEY[1:]]


def _star_sql() -> str:
    from hearth.operators.star import STAR_JOIN_SQL

    return STAR_JOIN_SQL


_KEYS = ", ".join(REPORT_KEY)


def peak_report_sql(duration: str) -> str:
    """DuckDB statement of a peak report over `market_history` and `states`."""
    return f"""
SELECT {_KEYS},
       max(median_sale_price) AS max_median_sale_price,
       max(adj_avg_homes_sold) AS max_avg_homes_sold,
       max(active_listings) AS max_active_listings,
       CAST(max(pct_active_listings_with_price_drops) * 100 AS DECIMAL(38,9)) AS max_active_listings_with_price_drops
FROM ({_star_sql()})
WHERE duration = '{duration}' AND region_type = 'metro'
GROUP BY {_KEYS}
"""


# DuckDB statement of the weekly average report.
AVERAGE_REPORT_SQL = f"""
SELECT {_KEYS},
       count(*) AS count_regions,
       CAST(sum(median_sale_price) / count(median_sale_price) AS DECIMAL(38,9)) AS avg_median_sale_price,
       CAST(sum(median_sale_ppsf) / count(median_sale_ppsf) AS DECIMAL(38,9)) AS avg_median_sale_ppsf,
       avg(active_listings)::DOUBLE AS avg_active_listings,
       CAST(sum(pct_active_listings_with_price_drops) / count(pct_active_listings_with_price_drops)
            AS DECIMAL(38,9)) * 100 AS avg_active_listings_with_price_drops,
       CAST(sum(median_days_on_market) / count(median_days_on_market) AS DECIMAL(38,9)) AS avg_median_days_on_market,
       CAST(sum(adj_avg_homes_sold) / count(adj_avg_homes_sold) AS DECIMAL(38,9)) AS avg_homes_sold
FROM ({_star_sql()})
WHERE duration = '1 weeks' AND region_type = 'metro'
GROUP BY {_KEYS}
"""
