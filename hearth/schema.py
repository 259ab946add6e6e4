"""Column layout of the weekly housing-market feed and of every table derived from it.

The feed has 40 columns: seven descriptors, sixteen metrics each followed by its
year-over-year twin, and the refresh time of the file.  The lake stores them under
their lower-case feed names; staging renames and reorders them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Descriptor columns of the feed, in feed order.
DESCRIPTORS = [
    "period_begin",
    "period_end",
    "region_type",
    "region_type_id",
    "region_name",
    "region_id",
    "duration",
]

# The sixteen metrics in feed order (each is followed by its `_yoy` twin in the feed).
FEED_METRICS = [
    "adjusted_average_new_listings",
    "average_pending_sales_listing_updates",
    "off_market_in_two_weeks",
    "adjusted_average_homes_sold",
    "median_new_listing_price",
    "median_sale_price",
    "median_days_to_close",
    "median_new_listing_ppsf",
    "active_listings",
    "median_days_on_market",
    "percent_active_listings_with_price_drops",
    "age_of_inventory",
    "weeks_of_supply",
    "median_pending_sqft",
    "average_sale_to_list_ratio",
    "median_sale_ppsf",
]

# The sixteen metrics in staged (report-friendly) order, by feed name.
STAGED_METRIC_ORDER = [
    "active_listings",
    "percent_active_listings_with_price_drops",
    "adjusted_average_new_listings",
    "average_pending_sales_listing_updates",
    "adjusted_average_homes_sold",
    "average_sale_to_list_ratio",
    "median_sale_price",
    "median_sale_ppsf",
    "median_new_listing_price",
    "median_new_listing_ppsf",
    "median_days_on_market",
    "median_days_to_close",
    "median_pending_sqft",
    "age_of_inventory",
    "weeks_of_supply",
    "off_market_in_two_weeks",
]

# Whole-number columns of the feed; every other metric is a double.
INTEGER_COLUMNS = {"region_type_id", "region_id", "off_market_in_two_weeks", "active_listings"}
TIMESTAMP_COLUMNS = {"period_begin", "period_end", "last_updated"}
STRING_COLUMNS = {"region_type", "region_name", "duration"}

FEED_COLUMNS: list[str] = (
    DESCRIPTORS
    + [name for metric in FEED_METRICS for name in (metric, metric + "_yoy")]
    + ["last_updated"]
)

# Key of one feed row: a region's window of a given length.
FEED_KEY = ["period_begin", "period_end", "region_id", "duration"]


def feed_type(name: str) -> T.DataType:
    """Spark type of a feed column as the lake stores it."""
    if name in TIMESTAMP_COLUMNS:
        return T.TimestampType()
    if name in STRING_COLUMNS:
        return T.StringType()
    if name in ("region_type_id", "region_id"):
        return T.LongType()
    if name in INTEGER_COLUMNS:
        return T.IntegerType()
    return T.DoubleType()


FEED_SCHEMA = T.StructType([T.StructField(c, feed_type(c), True) for c in FEED_COLUMNS])


def staged_name(feed_name: str) -> str:
    """Staged name of a feed column: shorter prefixes, everything else unchanged."""
    for prefix, short in (("adjusted_average_", "adj_avg_"), ("average_", "avg_"), ("percent_", "pct_")):
        if feed_name.startswith(prefix):
            return short + feed_name[len(prefix):]
    return feed_name


STAGED_METRICS: list[str] = [staged_name(m) for m in STAGED_METRIC_ORDER]
STAGED_YOY: list[str] = [staged_name(m) + "_yoy" for m in STAGED_METRIC_ORDER]
# All 32 staged metric columns: sixteen current values, then their sixteen twins.
METRIC_COLUMNS: list[str] = STAGED_METRICS + STAGED_YOY
STAGED_COLUMNS: list[str] = DESCRIPTORS + METRIC_COLUMNS + ["last_updated"]

# Feed name of each staged column.
FEED_NAME_OF: dict[str, str] = {staged_name(c): c for c in FEED_COLUMNS}

DECIMAL = T.DecimalType(38, 9)


def staged_type(name: str) -> T.DataType:
    """Spark type of a staged column."""
    if name in ("period_begin", "period_end"):
        return T.TimestampNTZType()
    if name == "last_updated":
        return T.TimestampType()
    if name in ("region_type", "region_name", "duration"):
        return T.StringType()
    if name in ("region_type_id", "region_id", "active_listings", "off_market_in_two_weeks"):
        return T.LongType()
    return DECIMAL


# Cleaned table: parsed name, state code and the state's descriptors sit among the descriptors.
CLEAN_COLUMNS: list[str] = (
    ["period_begin", "period_end", "region_type", "region_type_id", "region_name",
     "state_code", "state_name", "region", "division", "region_id", "duration"]
    + METRIC_COLUMNS
    + ["last_updated"]
)

# Deduplication key of the cleaning step.
CLEAN_KEY = [
    "period_begin", "period_end", "region_type", "region_name",
    "state_name", "duration", "active_listings",
]

FACT_COLUMNS: list[str] = (
    ["unique_id", "period_begin", "period_end", "region_type_id", "state_code", "region_id", "duration"]
    + METRIC_COLUMNS
    + ["last_updated"]
)

# Grouping keys shared by every report.
REPORT_KEY = ["period_begin", "period_end", "state_name", "region_type", "region_name", "duration"]

STATES_SCHEMA = T.StructType([
    T.StructField("state_code_id", T.StringType(), True),
    T.StructField("state_name", T.StringType(), True),
    T.StructField("region", T.StringType(), True),
    T.StructField("division", T.StringType(), True),
])

# Columns of one landed feed line.
LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_number", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
])
