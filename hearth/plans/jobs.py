"""Runnable jobs, one per query.  Each takes a session and the folder holding the
tables (`market_history`, `states`, `feed_lines` as Parquet) and returns a DataFrame.

Jobs that must store their result write it under a fresh folder of the shared
checkpoint folder (`spark.checkpoint.dir`) and return it read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import analytics, audits, constraints, dashboard, history, ingest, markets, models, price_index, reports, series, staging
from hearth.plans import refresh
from hearth.plans.marts import Star, checkpointed_star
from hearth.session import pin_utc, run_folder
from hearth.sources import feed
from hearth.sources import lake as lake_tables
from hearth.sources.lake import lake_snapshot_as_of as lake_snapshot
from hearth.sources.lake import read_lake, spread, state_lookup as read_states
from hearth.sources.tables import materialize, replace_table


def lake_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_lake(spark, f"{tables_dir}/market_history.parquet")


def states_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_states(spark, f"{tables_dir}/states.parquet")


def star_of(spark: SparkSession, tables_dir: str) -> Star:
    return checkpointed_star(lake_of(spark, tables_dir), states_of(spark, tables_dir))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as table `name` in a fresh run folder and return it read back."""
    return replace_table(df, f"{run_folder(df.sparkSession, name)}/{name}")


# Loading and staging ---------------------------------------------------------------

def state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 51-row state lookup, text unchanged."""
    return states_of(spark, tables_dir)


def stored_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored lake with the fixed feed schema imposed."""
    return lake_of(spark, tables_dir)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row in the staged layout."""
    return staging.standardize(lake_of(spark, tables_dir))


def parse_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored region name with its place name and state code."""
    return staging.region_name_parts(lake_of(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, deduplicated 44-column table."""
    return star_of(spark, tables_dir).clean


def dedup_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate groups that the cleaning step collapses."""
    return staging.dedup_collisions(
        staging.standardize(lake_of(spark, tables_dir)), states_of(spark, tables_dir)
    )


# Star schema -----------------------------------------------------------------------

def dim_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region dimension, written as a table."""
    return _stored(star_of(spark, tables_dir).dim_region, "dim_region")


def dim_region_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region type dimension, written as a table."""
    return _stored(star_of(spark, tables_dir).dim_region_type, "dim_region_type")


def dim_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state dimension, written as a table."""
    return _stored(star_of(spark, tables_dir).dim_state, "dim_state")


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table, written as a table."""
    return _stored(star_of(spark, tables_dir).fact, "fact")


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact rejoined to its three dimensions."""
    return star_of(spark, tables_dir).joined()


# Reports ---------------------------------------------------------------------------

def _peak(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    joined = star_of(spark, tables_dir).joined()
    stored = _stored(reports.peak_report(joined, reports.WINDOW_LABELS[key]), f"peak_report_{key}")
    return stored.orderBy(*reports.peak_order())


def peak_report_1w(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak report on 1-week windows, written as a table, highest price first."""
    return _peak(spark, tables_dir, "1w")


def peak_report_4w(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak report on 4-week windows, written as a table, highest price first."""
    return _peak(spark, tables_dir, "4w")


def peak_report_12w(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak report on 12-week windows, written as a table, highest price first."""
    return _peak(spark, tables_dir, "12w")


def average_report_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly average report, defined but not stored."""
    return reports.average_report(star_of(spark, tables_dir).joined(), "1 weeks")


def average_report_1w(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly average report behind the dashboard, written as a table, newest week first."""
    stored = _stored(average_report_frame(spark, tables_dir), "average_report_1w")
    return stored.orderBy(*reports.average_order())





# Dashboard -------------------------------------------------------------------------

def state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five measures averaged over all metros and weeks of each state."""
    return dashboard.state_summary(average_report_frame(spark, tables_dir))


def top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten leading states by average sale price."""
    return dashboard.top_states(state_summary(spark, tables_dir), 10)


def top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten leading metros nationwide by average sale price."""
    return dashboard.top_regions(average_report_frame(spark, tables_dir), 10)


def top_regions_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three leading metros of each state by average sale price."""
    return dashboard.top_regions_by_state(average_report_frame(spark, tables_dir), 3)


def weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National weekly series of the five measures."""
    return dashboard.weekly_trend(average_report_frame(spark, tables_dir))


def weekly_trend_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly series of the five measures per state."""
    return dashboard.weekly_trend(average_report_frame(spark, tables_dir), by=["state_name"]).select(
        "state_name", "period_begin", "metros", *dashboard.MEASURES
    )


def top_states_by_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five leading states on each measure."""
    return dashboard.top_states_by_measure(state_summary(spark, tables_dir), 5)


def top_regions_by_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten leading metros on each measure."""
    return dashboard.top_regions_by_measure(average_report_frame(spark, tables_dir), 10)


def filter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill-down: all metros of the most reported state, weeks starting in 2025."""
    report = average_report_frame(spark, tables_dir)
    return dashboard.filter_report(report, dashboard.busiest_state(report), "2025-01-01", "2026-01-01")


def compare_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most reported metros side by side on average sale price."""
    report = average_report_frame(spark, tables_dir)
    return dashboard.compare_regions(report, dashboard.most_reported_metros(report, 3), 3)


def trend_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rise or fall of each metro's average sale price since its previous week."""
    return dashboard.trend_direction(average_report_frame(spark, tables_dir))


def state_rank_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked every week by the mean sale price of their metros."""
    return dashboard.state_rank_by_week(average_report_frame(spark, tables_dir))


def rolling_4w_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metro's average sale price smoothed over a trailing four-week window."""
    return dashboard.rolling_trend(average_report_frame(spark, tables_dir), days=21)


def price_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metro's long-run price trend as a least-squares slope per year."""
    return dashboard.price_trend_slope(average_report_frame(spark, tables_dir))


# Lake audits -----------------------------------------------------------------------

def lake_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, regions, newest period and newest load per region type and window length."""
    return audits.lake_freshness(lake_of(spark, tables_dir))


def month_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, regions and period range per month partition of the consolidated table."""
    return audits.month_partition_counts(lake_of(spark, tables_dir))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks missing inside each region's weekly series."""
    return audits.coverage_gaps(lake_of(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows loaded after the first load of their period."""
    return audits.late_arrivals(lake_of(spark, tables_dir))


def null_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows with a missing key part, which every load appends again."""
    return audits.null_key_rows(lake_of(spark, tables_dir))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows repeated identically in every column."""
    return audits.exact_duplicates(lake_of(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and NaN counts of every lake column."""
    return audits.null_profile(lake_of(spark, tables_dir))


def lake_snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake as it stood at 2026-02-05 00:00 UTC, from each row's load time."""
    return lake_snapshot(lake_of(spark, tables_dir), "2026-02-05 00:00:00")


def unknown_state_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed state codes missing from the state lookup."""
    return audits.unknown_state_codes(lake_of(spark, tables_dir), states_of(spark, tables_dir))


def unique_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate ids shared by several fact rows."""
    return audits.unique_id_collisions(star_of(spark, tables_dir).fact)


def region_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region ids known under more than one name."""
    return audits.region_name_changes(star_of(spark, tables_dir).dim_region)


# Landed feed and the insert-only load ------------------------------------------------

def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return spread(spark.read.parquet(f"{tables_dir}/feed_lines.parquet"))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed lines parsed by position into the 40 typed feed columns."""
    return feed.read_feed(lines_of(spark, tables_dir))


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed landed lines with their reason, written apart as a quarantine table."""
    return _stored(feed.feed_rejects(lines_of(spark, tables_dir)), "feed_rejects")


def read_feed_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed lines parsed strictly: raises FeedFormatError if any line is malformed."""
    return feed.read_feed_strict(lines_of(spark, tables_dir))


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's header checked against the feed layout."""
    return feed.header_check(lines_of(spark, tables_dir))


def new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose key is not yet stored (plain equality)."""
    return ingest.new_records(feed.read_feed(lines_of(spark, tables_dir)), lake_of(spark, tables_dir))


def new_records_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose key is not yet stored, NULL key parts matching NULL."""
    return ingest.new_records(
        feed.read_feed(lines_of(spark, tables_dir)), lake_of(spark, tables_dir), null_safe=True
    )


def landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed landed rows with the file name and landing time that order the load."""
    return feed.read_feed(lines_of(spark, tables_dir), keep=("file_name", "landed_at"))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, rows extracted and rows the insert-only load would append."""
    incoming = landed_rows(spark, tables_dir)
    appended = ingest.appended_rows(incoming, lake_of(spark, tables_dir))
    return ingest.load_counts(lines_of(spark, tables_dir), incoming, appended)


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load: creates a new lake in a run folder from the landed files."""
    lake_path = f"{run_folder(spark, 'initial_load')}/lake"
    appended, _ = ingest.ingest(spark, lines_of(spark, tables_dir), lake_path)
    return appended


def revised_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that revise stored rows of the same key, with the changed metrics."""
    return ingest.revised_rows(feed.read_feed(lines_of(spark, tables_dir)), lake_of(spark, tables_dir))


# Consolidated table ----------------------------------------------------------------

def publish_consolidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake published as the consolidated table in a run folder: replaced in full,
    partitioned by month, clustered by region name.  Returned with `period_month`."""
    target = f"{run_folder(spark, 'consolidated')}/consolidated"
    return lake_tables.publish_consolidated(lake_of(spark, tables_dir), target)


def report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly report rows that the pending load adds, removes or changes."""
    before, after = refresh.report_after_load(
        lake_of(spark, tables_dir), landed_rows(spark, tables_dir), states_of(spark, tables_dir)
    )
    return refresh.report_changes(before, after)


# Analytics -------------------------------------------------------------------------

def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of weekly metro sale prices per state."""
    return analytics.approx_price_quantiles(clean(spark, tables_dir))


def approx_distinct_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct regions reporting each week."""
    return analytics.approx_distinct_regions(clean(spark, tables_dir))


def listing_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sale prices more than three deviations from their region's mean."""
    return analytics.listing_anomalies(clean(spark, tables_dir))


def yoy_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported year-over-year price changes that disagree with the rows a year earlier."""
    return analytics.yoy_check(clean(spark, tables_dir))


def state_region_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly metro prices rolled up through state, division, region and country."""
    return analytics.state_region_rollup(clean(spark, tables_dir))


def region_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region ids linked through shared place names within a state."""
    return analytics.region_identity_groups(clean(spark, tables_dir))


def metro_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metros segmented into four market types by k-means."""
    return models.metro_clusters(clean(spark, tables_dir))


def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metro's weekly average sale price forecast four weeks ahead."""
    return models.price_forecast(average_report_frame(spark, tables_dir))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at every stage from lake to reports, computed in one job."""
    lake = lake_of(spark, tables_dir)
    model = star_of(spark, tables_dir)
    staged = staging.standardize(lake)
    with_listings = staged.where("active_listings IS NOT NULL")
    joined = model.joined()
    stages = [
        ("lake", lake),
        ("staged", staged),
        ("with_listings", with_listings),
        ("with_state", staging.parse_region(with_listings).where("state_code IS NOT NULL")),
        ("cleaned", model.clean),
        ("fact", model.fact),
        ("distinct_unique_id", model.fact.select("unique_id").distinct()),
        ("regions", model.dim_region),
        ("region_types", model.dim_region_type),
        ("states", model.dim_state),
        ("peak_1w", reports.peak_report(joined, "1 weeks")),
        ("peak_4w", reports.peak_report(joined, "4 weeks")),
        ("peak_12w", reports.peak_report(joined, "12 weeks")),
        ("average_1w", reports.average_report(joined, "1 weeks")),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


def lake_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per landed file of every load, with the range of their keys, from a copy of the lake's keys that
    lies in a folder for each load and file."""
    pin_utc(spark)
    layout = spark.read.parquet(f"{tables_dir}/lake_layout.parquet")
    folders = ["load_folder", "file_name"]
    path = f"{run_folder(spark, 'load_history')}/keys"
    layout.write.partitionBy(*folders).parquet(path)
    # The names come from the folders, as text even where they look like dates.
    return audits.lake_load_history(spark.read.schema(layout.schema).parquet(path))


def metro_report_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly metro averages by region id, over the lake and the history of metros that share a name."""
    lake = lake_of(spark, tables_dir).unionByName(read_lake(spark, f"{tables_dir}/market_namesakes.parquet"))
    clean = staging.clean_lake(lake, states_of(spark, tables_dir), keys=[*staging.CLEAN_KEY, "region_id"])
    return reports.metro_report_by_id(clean)


def supply_demand_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new listings per home sold of each metro, with the change against a year earlier."""
    return reports.supply_demand_balance(star_of(spark, tables_dir).joined())


def region_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each region's name and state code, written as a table."""
    return _stored(history.region_history(clean(spark, tables_dir)), "region_history")


def mart_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of the data tests over the dimensions and the fact, one row for each."""
    model = star_of(spark, tables_dir)
    tables = {"dim_region": model.dim_region, "dim_region_type": model.dim_region_type, "dim_state": model.dim_state, "fact": model.fact, "states": states_of(spark, tables_dir)}
    return constraints.check_tables(tables, constraints.MART_CONSTRAINTS)


def comparable_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five markets most like each metro, with the change in active listings of both."""
    return markets.comparable_markets(materialize(metro_report_by_id(spark, tables_dir), "metro_report"))


def seasonal_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale prices and sales of each state by calendar month, against their level of a year."""
    return markets.seasonal_pattern(metro_report_by_id(spark, tables_dir))


def complete_weekly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metro's five measures for every week, with gaps filled from the weeks around them."""
    return series.complete_weekly_series(metro_report_by_id(spark, tables_dir))


def state_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price index of each state by week, undisturbed by which metros report."""
    return price_index.state_price_index(metro_report_by_id(spark, tables_dir))


def price_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price forecasts of the newest 52 weeks, beside what came and a naive forecast."""
    return models.price_forecast_backtest(materialize(metro_report_by_id(spark, tables_dir), "metro_report"))
