"""The weekly refresh: load new feed rows, publish the lake, rebuild the marts.

Tables live under one warehouse folder: `consolidated`, `clean`, `fact`, the three
dimensions and the four reports.  Reports are stored partitioned by the month of
`period_begin`, so an incremental refresh can replace just the months a load can
change.  Every table is replaced only once its new version is completely written."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearth.operators import ingest, reports, star
from hearth.operators.staging import standardize
from hearth.plans.marts import (
    Star,
    by_month,
    checkpointed_star,
    clean_months,
    read_star_table,
    report_frames,
    star_from_clean,
    write_star,
)
from hearth.schema import FEED_COLUMNS
from hearth.sources.feed import read_feed
from hearth.sources.lake import (
    consolidated_layout,
    months_together,
    publish_consolidated,
    read_consolidated,
    read_lake,
    with_period_month,
)
from hearth.sources.tables import finish_swap, materialize, path_exists, replace_table

REPORT_NAMES = ["peak_report_1w", "peak_report_4w", "peak_report_12w", "average_report_1w"]
DIMENSION_KEYS = {"dim_region": "region_id", "dim_region_type": "region_type_id", "dim_state": "state_code"}
STAR_TABLES = ["clean", "fact", "dim_region", "dim_region_type", "dim_state"]


def _month(c: str = "period_begin"):
    return F.trunc(F.to_date(F.col(c)), "month")


def in_months(months: list) -> Column:
    """`period_month` is one of `months`; a None in the list matches the NULL month."""
    known = [m for m in months if m is not None]
    hit = F.col("period_month").isin(known) if known else F.lit(False)
    if any(m is None for m in months):
        hit = hit | F.col("period_month").isNull()
    return hit


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Replace a report table in full, partitioned by the month of `period_begin`."""
    stored = replace_table(months_together(df.withColumn("period_month", _month())), path, partition_by=["period_month"])
    return stored.drop("period_month")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A stored report without its layout-only month column."""
    return spark.read.parquet(path).drop("period_month")


def rebuild_marts(spark: SparkSession, lake_path: str, states: DataFrame, root: str) -> dict[str, DataFrame]:
    """Publish the lake and rebuild the cleaned data, star schema and reports in full."""
    publish_consolidated(read_lake(spark, lake_path), f"{root}/consolidated")
    model = write_star(read_consolidated(spark, f"{root}/consolidated"), states, root)
    return {name: write_report(df, f"{root}/{name}") for name, df in report_frames(model).items()}


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Expose the warehouse under `root` to SQL: `staged` as a view over the consolidated
    table, and every stored table under its own name."""
    names = []
    staged = standardize(read_consolidated(spark, f"{root}/consolidated"))
    staged.createOrReplaceTempView("staged")
    names.append("staged")
    for name in STAR_TABLES:
        read_star_table(spark, root, name).createOrReplaceTempView(name)
        names.append(name)
    for name in REPORT_NAMES:
        read_report(spark, f"{root}/{name}").createOrReplaceTempView(name)
        names.append(name)
    return names


def refresh_marts(spark: SparkSession, lines: DataFrame, lake_path: str, states: DataFrame, root: str) -> DataFrame:
    """Weekly refresh: the insert-only load first, then a full rebuild of every table.

    Returns the weekly average report read back."""
    ingest.ingest(spark, lines, lake_path)
    return rebuild_marts(spark, lake_path, states, root)["average_report_1w"]


def _stored_star(spark: SparkSession, root: str) -> Star:
    t = {name: read_star_table(spark, root, name) for name in STAR_TABLES}
    return Star(t["clean"], t["fact"], t["dim_region"], t["dim_region_type"], t["dim_state"])


def overwrite_months(df: DataFrame, path: str, months: list) -> None:
    """Replace the partitions of `months` by the rows of `df` (it carries `period_month`), leaving other
    months as they are; each is swapped in once its files are committed.  A month without rows becomes empty."""
    spark, written = df.sparkSession, Observation("rows_by_month")
    rows = [F.count_if(F.col("period_month").eqNullSafe(F.lit(m))).alias(f"month_{i}") for i, m in enumerate(months)]
    (
        df.where(in_months(months))
        .observe(written, F.count(F.lit(1)).alias("rows"), *rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period_month")
        .parquet(path)
    )
    for i, month in enumerate(months):
        partition = f"{path}/period_month={'__HIVE_DEFAULT_PARTITION__' if month is None else month}"
        if not written.get[f"month_{i}"] and path_exists(spark, partition):
            spark.createDataFrame([], df.drop("period_month").schema).write.mode("overwrite").parquet(partition)


class Rebuilds:
    """Months of a warehouse that runs have begun to change, until all its tables are rebuilt for them.

    A run lists its months before it changes anything.  If it stops, the next run finds them
    here and rebuilds them with its own."""

    SCHEMA = "run string, month date, done boolean"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/rebuilds"

    def _append(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def begin(self, months: list) -> str:
        run = uuid.uuid4().hex
        if months:
            self._append([(run, month, False) for month in months])
        return run

    def finish(self, *runs: str) -> None:
        if runs:
            self._append([(run, None, True) for run in runs])

    def open(self) -> tuple[list, list[str]]:
        """The months still to be rebuilt, and the runs that listed them."""
        if not path_exists(self.spark, self.path):
            return [], []
        log = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        rows = log.where("NOT done").join(log.where("done").select("run"), "run", "left_anti").select("run", "month").distinct().collect()
        return sorted({r.month for r in rows}, key=lambda m: (m is None, m)), sorted({r.run for r in rows})


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Values of `key` whose dimension rows differ between two versions."""
    return old.exceptAll(new).unionByName(new.exceptAll(old)).select(key).distinct()


def _months_of(rows: DataFrame) -> list:
    """The months in which rows of the lake lie.  One value per calendar month, so the list stays small."""
    return [r.period_month for r in with_period_month(rows).select("period_month").distinct().collect()]


def refresh_reports_incremental(
    spark: SparkSession, lines: DataFrame, lake_path: str, states: DataFrame, root: str
) -> DataFrame:
    """Weekly refresh that reads and rewrites only the months a load can change.

    Deduplication groups never span two weeks, so only the months of the appended
    rows are published and cleaned again, and their fact partitions replaced.  The small
    dimensions are rebuilt from the stored cleaned table.  Each report is recomputed
    for those months plus every month holding a row of a region, region type or state
    whose dimension rows changed (a renamed region changes all its weeks).  Months are
    listed before they change, so that a run which stops at any point is completed
    by the next.  Afterwards every table equals a full rebuild.  Returns the weekly
    average report."""
    for name in ("consolidated", *STAR_TABLES, *REPORT_NAMES):
        finish_swap(spark, f"{root}/{name}")
    rebuilds = Rebuilds(spark, root)
    landed = rebuilds.begin(_months_of(read_feed(lines)))
    appended, _ = ingest.ingest(spark, lines, lake_path)
    # Most landed rows are stored already; only the months of new ones change.
    rebuilds.begin(_months_of(appended))
    rebuilds.finish(landed)
    months, _ = rebuilds.open()
    if months:
        _rebuild_months(spark, lake_path, states, root, months)
    fresh, facts, renamed = star_from_clean(read_star_table(spark, root, "clean")), read_star_table(spark, root, "fact"), set()
    for dim, key in DIMENSION_KEYS.items():
        changed = materialize(changed_keys(read_star_table(spark, root, dim), getattr(fresh, dim), key), f"changed_{dim}")
        hit = facts.join(changed, facts[key].eqNullSafe(changed[key]), "left_semi")
        renamed |= {r.month for r in hit.select(_month().alias("month")).distinct().collect()}
    rebuilds.begin([m for m in renamed if m not in months])
    for dim in DIMENSION_KEYS:
        replace_table(getattr(fresh, dim), f"{root}/{dim}")
    months, runs = rebuilds.open()
    if months:
        for name, df in report_frames(_stored_star(spark, root)).items():
            overwrite_months(months_together(df.withColumn("period_month", _month())), f"{root}/{name}", months)
    rebuilds.finish(*runs)
    return read_report(spark, f"{root}/average_report_1w")


def _rebuild_months(spark: SparkSession, lake_path: str, states: DataFrame, root: str, months: list) -> None:
    """Publish, clean and store the facts of some months of the lake anew."""
    lake = with_period_month(read_lake(spark, lake_path)).where(in_months(months))
    overwrite_months(consolidated_layout(lake), f"{root}/consolidated", months)
    published = spark.read.parquet(f"{root}/consolidated").where(in_months(months))
    overwrite_months(clean_months(published.select(*FEED_COLUMNS), states), f"{root}/clean", months)
    cleaned = spark.read.parquet(f"{root}/clean").where(in_months(months))
    overwrite_months(by_month(star.fact(cleaned.drop("period_month"))), f"{root}/fact", months)


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report keys added, removed or changed between two versions of the weekly report.

    Keys match NULL-safely; decimals and counts compare exactly, doubles within a
    relative 1e-9."""
    keys = reports.REPORT_KEY
    values = [c for c in before.columns if c not in keys]
    b, a = before.alias("b"), after.alias("a")
    cond = None
    for k in keys:
        part = F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}"))
        cond = part if cond is None else cond & part
    joined = b.withColumn("_in_b", F.lit(True)).alias("b").join(
        a.withColumn("_in_a", F.lit(True)).alias("a"), cond, "full_outer"
    )
    differs = F.lit(False)
    for c in values:
        x, y = F.col(f"b.{c}"), F.col(f"a.{c}")
        if dict(before.dtypes)[c] == "double":
            same = (x.isNull() & y.isNull()) | (
                x.isNotNull() & y.isNotNull()
                & (F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y)))
            )
        else:
            same = x.eqNullSafe(y)
        differs = differs | ~same
    change = (
        F.when(F.col("b._in_b").isNull(), "added")
        .when(F.col("a._in_a").isNull(), "removed")
        .when(differs, "changed")
    )
    out = joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys], change.alias("change")
    )
    return out.where(F.col("change").isNotNull())


def report_after_load(lake: DataFrame, incoming: DataFrame, states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The weekly report over a lake, and over the same lake plus what a load of the
    parsed `incoming` rows (with `file_name` and `landed_at`) would append."""
    appended = ingest.appended_rows(incoming, lake).drop("file_name", "landed_at")
    before = reports.average_report(checkpointed_star(lake, states).joined())
    after = reports.average_report(checkpointed_star(lake.unionByName(appended), states).joined())
    return before, after
