"""Dashboard views over the weekly average report: state roll-ups, rankings, trend
lines, drill-downs and comparisons.  All of them read the stored report, which is
small next to the lake, and rank with partial top-k limits before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The five dashboard measures and the report column each one averages.
MEASURES = {
    "sale_price": "avg_median_sale_price",
    "sale_ppsf": "avg_median_sale_ppsf",
    "homes_sold": "avg_homes_sold",
    "active_listings": "avg_active_listings",
    "days_on_market": "avg_median_days_on_market",
}

SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365.25


def _means() -> list[Column]:
    return [F.avg(src).cast("double").alias(name) for name, src in MEASURES.items()]


def top_k(df: DataFrame, k: int, order: list[Column], partition_by: list[str] | None = None,
          rank_name: str = "rank") -> DataFrame:
    """The first `k` rows per partition in `order`, numbered from 1.

    Spark keeps a partial top-k per map task before the shuffle, so the ranking moves
    at most k rows per task and group however large the input is."""
    w = Window.partitionBy(*(partition_by or [])).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def state_summary(report: DataFrame) -> DataFrame:
    """Per state (NULL its own row): report rows and the five measures averaged over all weeks."""
    return report.groupBy("state_name").agg(F.count(F.lit(1)).alias("report_rows"), *_means())


def top_states(summary: DataFrame, k: int = 10) -> DataFrame:
    """The leading states by average sale price, ties by name."""
    ranked = top_k(
        summary.where(F.col("state_name").isNotNull() & F.col("sale_price").isNotNull()),
        k,
        [F.col("sale_price").desc(), F.col("state_name").asc()],
    )
    return ranked.select("rank", "state_name", "sale_price")


def metro_candidates(report: DataFrame) -> DataFrame:
    """Per (state, metro name) of a known state: report rows and the five measures over all weeks."""
    return (
        report.where(F.col("state_name").isNotNull())
        .groupBy("state_name", "region_name")
        .agg(F.count(F.lit(1)).alias("report_rows"), *_means())
    )


def top_regions(report: DataFrame, k: int = 10) -> DataFrame:
    """The top metros nationwide by average sale price; a name in two states is two metros."""
    ranked = top_k(
        metro_candidates(report).where(F.col("sale_price").isNotNull()),
        k,
        [F.col("sale_price").desc(), F.col("state_name").asc(), F.col("region_name").asc()],
    )
    return ranked.select("rank", "state_name", "region_name", "sale_price", "report_rows")


def top_regions_by_state(report: DataFrame, k: int = 3) -> DataFrame:
    """The top `k` metros of each state by average sale price."""
    ranked = top_k(
        metro_candidates(report).where(F.col("sale_price").isNotNull()),
        k,
        [F.col("sale_price").desc(), F.col("region_name").asc()],
        partition_by=["state_name"],
    )
    return ranked.select("rank", "state_name", "region_name", "sale_price", "report_rows")


def weekly_trend(report: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Weekly series of the five measures, nationally or per the `by` columns."""
    keys = list(by or []) + ["period_begin"]
    return report.groupBy(*keys).agg(F.count(F.lit(1)).alias("metros"), *_means())


def _unpivot_measures(df: DataFrame, ids: list[str]) -> DataFrame:
    return df.unpivot(ids, list(MEASURES), "measure", "value").where(F.col("value").isNotNull())


def top_states_by_measure(summary: DataFrame, k: int = 5) -> DataFrame:
    """For each measure, the leading `k` states, ties by name."""
    long = _unpivot_measures(summary.where(F.col("state_name").isNotNull()), ["state_name"])
    ranked = top_k(long, k, [F.col("value").desc(), F.col("state_name").asc()], partition_by=["measure"])
    return ranked.select("measure", "rank", "state_name", "value")


def top_regions_by_measure(report: DataFrame, k: int = 10) -> DataFrame:
    """For each measure, the leading `k` metros across all weeks."""
    long = _unpivot_measures(metro_candidates(report), ["state_name", "region_name"])
    ranked = top_k(
        long, k,
        [F.col("value").desc(), F.col("state_name").asc(), F.col("region_name").asc()],
        partition_by=["measure"],
    )
    return ranked.select("measure", "rank", "state_name", "region_name", "value")


def busiest_state(report: DataFrame) -> DataFrame:
    """One row: the known state with the most report rows, ties to the smallest name."""
    counts = report.where(F.col("state_name").isNotNull()).groupBy("state_name").count()
    return top_k(counts, 1, [F.col("count").desc(), F.col("state_name").asc()]).select("state_name")


def filter_report(report: DataFrame, states: DataFrame | list[str], start, end,
                  regions: list[str] | None = None) -> DataFrame:
    """Report rows of the given states (a list, or a small DataFrame of `state_name`),
    optionally of the given metro names, with `period_begin` in [start, end)."""
    rows = report.where(
        (F.col("period_begin") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("period_begin") < F.lit(end).cast("timestamp_ntz"))
    )
    if regions is not None:
        rows = rows.where(F.col("region_name").isin(regions))
    if isinstance(states, DataFrame):
        chosen = F.broadcast(states.select(F.col("state_name").alias("_state")))
        return rows.join(chosen, rows["state_name"] == chosen["_state"], "left_semi")
    return rows.where(F.col("state_name").isin(states))


def most_reported_metros(report: DataFrame, k: int = 3) -> DataFrame:
    """The `k` (state, metro name) pairs of known states with the most report rows, numbered."""
    counts = report.where(F.col("state_name").isNotNull()).groupBy("state_name", "region_name").count()
    return top_k(
        counts, k,
        [F.col("count").desc(), F.col("state_name").asc(), F.col("region_name").asc()],
        rank_name="slot",
    ).select("state_name", "region_name", "slot")


def compare_regions(report: DataFrame, chosen: DataFrame, slots: int = 3,
                    metric: str = "avg_median_sale_price") -> DataFrame:
    """Chosen metros side by side per week: columns `metro_1` to `metro_<slots>`.

    `chosen` holds `state_name`, `region_name` and `slot` (1 to `slots`); it is a
    short list by construction and is broadcast.  A week appears when at least one
    chosen metro has a row in it."""
    slots = list(range(1, slots + 1))
    c = F.broadcast(chosen).alias("c")
    r = report.alias("r")
    joined = r.join(
        c,
        F.col("r.state_name").eqNullSafe(F.col("c.state_name"))
        & F.col("r.region_name").eqNullSafe(F.col("c.region_name")),
        "inner",
    )
    wide = joined.groupBy(F.col("r.period_begin").alias("period_begin")).pivot("slot", slots).agg(
        F.max(F.col(f"r.{metric}"))
    )
    return wide.select("period_begin", *[F.col(str(s)).alias(f"metro_{s}") for s in slots])


def _exact_difference(a: Column, b: Column) -> Column:
    # Narrow both sides so the difference keeps nine decimal places.
    return (a.try_cast("decimal(37,9)") - b.try_cast("decimal(37,9)")).cast("decimal(38,9)")


def trend_direction(report: DataFrame, metric: str = "avg_median_sale_price") -> DataFrame:
    """Each report row with the change since the same metro's previous reported week."""
    micros = F.unix_micros(F.col("period_begin").cast("timestamp"))
    earlier = (
        Window.partitionBy("state_name", "region_name")
        .orderBy(micros)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    point = F.when(F.col("period_begin").isNotNull(), F.struct(F.col("period_begin").alias("at"), F.col(metric).alias("v")))
    prev = F.when(F.col("period_begin").isNotNull(), F.max(point).over(earlier))
    with_prev = report.withColumn("_prev", prev)
    change = _exact_difference(F.col(metric), F.col("_prev.v"))
    return with_prev.select(
        "state_name",
        "region_name",
        "period_begin",
        F.col(metric),
        F.col("_prev.at").alias("previous_period_begin"),
        change.alias("change"),
    ).withColumn(
        "direction",
        F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down").when(F.col("change") == 0, "flat"),
    )


def state_rank_by_week(report: DataFrame) -> DataFrame:
    """Every week, known states ranked densely by the mean sale price of their metros."""
    means = (
        report.where(F.col("state_name").isNotNull() & F.col("period_begin").isNotNull())
        .groupBy("period_begin", "state_name")
        .agg(F.avg("avg_median_sale_price").cast("double").alias("mean_price"))
        .where(F.col("mean_price").isNotNull())
    )
    w = Window.partitionBy("period_begin").orderBy(F.col("mean_price").desc())
    return means.withColumn("price_rank", F.dense_rank().over(w))


def rolling_trend(report: DataFrame, days: int = 21, metric: str = "avg_median_sale_price") -> DataFrame:
    """Trailing mean of a metro's weekly values over rows at most `days` earlier, itself included."""
    seconds = F.unix_seconds(F.col("period_begin").cast("timestamp"))
    w = (
        Window.partitionBy("state_name", "region_name")
        .orderBy(seconds)
        .rangeBetween(-days * SECONDS_PER_DAY, 0)
    )
    return report.where(F.col("period_begin").isNotNull()).select(
        "state_name",
        "region_name",
        "period_begin",
        F.avg(metric).over(w).cast("double").alias("rolling_price"),
        F.count(F.lit(1)).over(w).cast("int").alias("weeks_in_window"),
    )


def price_trend_slope(report: DataFrame, metric: str = "avg_median_sale_price") -> DataFrame:
    """Least-squares slope per year of each metro's weekly values, for metros with two or more weeks.

    Uses the population covariance over the variance of time, which Spark accumulates
    with numerically stable partial aggregates."""
    years = F.unix_seconds(F.col("period_begin").cast("timestamp")) / (SECONDS_PER_DAY * DAYS_PER_YEAR)
    points = report.where(
        F.col("state_name").isNotNull() & F.col("period_begin").isNotNull() & F.col(metric).isNotNull()
    ).select("state_name", "region_name", years.alias("x"), F.col(metric).cast("double").alias("y"))
    return (
        points.groupBy("state_name", "region_name")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")).alias("slope_per_year"),
            F.min("x").alias("_first"),
            F.max("x").alias("_last"),
        )
        .where(F.col("_first") < F.col("_last"))
        .drop("_first", "_last")
    )


def _report_sql() -> str:
    from hearth.operators.reports import AVERAGE_REPORT_SQL

    return AVERAGE_REPORT_SQL


_R = f"({_report_sql()})"
# Decimal means as exact sum over count, so equal inputs give equal means.
_MEANS_SQL = ", ".join(f"(sum({src}) / count({src}))::DOUBLE AS {name}" for name, src in MEASURES.items())

# DuckDB statements of the dashboard views, over `market_history` and `states`.
STATE_SUMMARY_SQL = f"SELECT state_name, count(*) AS report_rows, {_MEANS_SQL} FROM {_R} GROUP BY state_name"
TOP_STATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sale_price DESC, state_name) AS INTEGER) AS rank, state_name, sale_price
FROM ({STATE_SUMMARY_SQL}) WHERE state_name IS NOT NULL AND sale_price IS NOT NULL
QUALIFY rank <= 10
"""
_CANDIDATES_SQL = f"""
SELECT state_name, region_name, count(*) AS report_rows, {_MEANS_SQL}
FROM {_R} WHERE state_name IS NOT NULL GROUP BY state_name, region_name
"""
TOP_REGIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sale_price DESC, state_name, region_name) AS INTEGER) AS rank,
       state_name, region_name, sale_price, report_rows
FROM ({_CANDIDATES_SQL}) WHERE sale_price IS NOT NULL
QUALIFY rank <= 10
"""
TOP_REGIONS_BY_STATE_SQL = f"""
SELECT CAST(row_number() OVER (PARTITION BY state_name ORDER BY sale_price DESC, region_name) AS INTEGER) AS rank,
       state_name, region_name, sale_price, report_rows
FROM ({_CANDIDATES_SQL}) WHERE sale_price IS NOT NULL
QUALIFY rank <= 3
"""
WEEKLY_TREND_SQL = f"SELECT period_begin, count(*) AS metros, {_MEANS_SQL} FROM {_R} GROUP BY period_begin"
WEEKLY_TREND_STATE_SQL = (
    f"SELECT state_name, period_begin, count(*) AS metros, {_MEANS_SQL} FROM {_R} GROUP BY state_name, period_begin"
)
_STATE_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, state_name, {m} AS value FROM ({STATE_SUMMARY_SQL}) "
    f"WHERE state_name IS NOT NULL AND {m} IS NOT NULL"
    for m in MEASURES
)
TOP_STATES_BY_MEASURE_SQL = f"""
SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC, state_name) AS INTEGER) AS rank,
       state_name, value
FROM ({_STATE_LONG_SQL}) QUALIFY rank <= 5
"""
_METRO_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, state_name, region_name, {m} AS value FROM ({_CANDIDATES_SQL}) WHERE {m} IS NOT NULL"
    for m in MEASURES
)
TOP_REGIONS_BY_MEASURE_SQL = f"""
SELECT measure,
       CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC, state_name, region_name) AS INTEGER) AS rank,
       state_name, region_name, value
FROM ({_METRO_LONG_SQL}) QUALIFY rank <= 10
"""
FILTER_REPORT_SQL = f"""
WITH r AS {_R},
     chosen AS (SELECT state_name FROM r WHERE state_name IS NOT NULL GROUP BY state_name
                ORDER BY count(*) DESC, state_name LIMIT 1)
SELECT r.* FROM r JOIN chosen USING (state_name)
WHERE r.period_begin >= TIMESTAMP '2025-01-01' AND r.period_begin < TIMESTAMP '2026-01-01'
"""
COMPARE_REGIONS_SQL = f"""
WITH r AS {_R},
     chosen AS (SELECT state_name, region_name,
                       row_number() OVER (ORDER BY count(*) DESC, state_name, region_name) AS slot
                FROM r WHERE state_name IS NOT NULL GROUP BY state_name, region_name QUALIFY slot <= 3)
SELECT r.period_begin,
       max(CASE WHEN slot = 1 THEN avg_median_sale_price END) AS metro_1,
       max(CASE WHEN slot = 2 THEN avg_median_sale_price END) AS metro_2,
       max(CASE WHEN slot = 3 THEN avg_median_sale_price END) AS metro_3
FROM r JOIN chosen c ON r.state_name IS NOT DISTINCT FROM c.state_name
                    AND r.region_name IS NOT DISTINCT FROM c.region_name
GROUP BY r.period_begin
"""
TREND_DIRECTION_SQL = f"""
WITH r AS {_R},
     p AS (SELECT *, CASE WHEN period_begin IS NOT NULL THEN max(period_begin) OVER (
                    PARTITION BY state_name, region_name ORDER BY period_begin
                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS previous_period_begin
           FROM r),
     v AS (SELECT state_name, region_name, period_begin, max(avg_median_sale_price) AS previous_price
           FROM r GROUP BY ALL)
SELECT *, CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' WHEN change = 0 THEN 'flat' END AS direction
FROM (SELECT p.state_name, p.region_name, p.period_begin, p.avg_median_sale_price, p.previous_period_begin,
             p.avg_median_sale_price - v.previous_price AS change
      FROM p LEFT JOIN v ON v.state_name IS NOT DISTINCT FROM p.state_name
                        AND v.region_name IS NOT DISTINCT FROM p.region_name
                        AND v.period_begin = p.previous_period_begin)
"""
STATE_RANK_BY_WEEK_SQL = f"""
SELECT period_begin, state_name, mean_price,
       CAST(dense_rank() OVER (PARTITION BY period_begin ORDER BY mean_price DESC) AS INTEGER) AS price_rank
FROM (SELECT period_begin, state_name, avg(avg_median_sale_price)::DOUBLE AS mean_price
      FROM {_R} WHERE state_name IS NOT NULL AND period_begin IS NOT NULL
      GROUP BY period_begin, state_name)
WHERE mean_price IS NOT NULL
"""
ROLLING_4W_TREND_SQL = f"""
WITH r AS (SELECT * FROM {_R} WHERE period_begin IS NOT NULL)
SELECT a.state_name, a.region_name, a.period_begin,
       avg(b.avg_median_sale_price)::DOUBLE AS rolling_price, CAST(count(*) AS INTEGER) AS weeks_in_window
FROM r a JOIN r b
  ON b.state_name IS NOT DISTINCT FROM a.state_name AND b.region_name IS NOT DISTINCT FROM a.region_name
 AND b.period_begin <= a.period_begin AND b.period_begin >= a.period_begin - INTERVAL 21 DAY
GROUP BY a.state_name, a.region_name, a.period_begin, a.period_end
"""
PRICE_TREND_SLOPE_SQL = f"""
SELECT state_name, region_name, count(*) AS points,
       regr_slope(avg_median_sale_price::DOUBLE, epoch(period_begin) / 86400.0 / 365.25) AS slope_per_year
FROM {_R}
WHERE state_name IS NOT NULL AND period_begin IS NOT NULL AND avg_median_sale_price IS NOT NULL
GROUP BY state_name, region_name HAVING count(DISTINCT period_begin) >= 2
"""
