"""The mart build: cleaned data, the star schema and the four reports, from one lake."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators import reports, star
from hearth.operators.staging import clean_lake, cleaned_columns, stored_survivors, survivors_by_repeats
from hearth.sources.lake import months_together, spread, with_period_month
from hearth.sources.tables import materialize, replace_table


@dataclass
class Star:
    """The cleaned table, the fact and its three dimensions."""

    clean: DataFrame
    fact: DataFrame
    dim_region: DataFrame
    dim_region_type: DataFrame
    dim_state: DataFrame

    def joined(self) -> DataFrame:
        """The fact rejoined to its dimensions, the shared input of every report.

        The dimensions are stored first.  The planner then knows their size before it plans the join, and
        broadcasts small ones instead of shuffling the fact by keys of few values."""
        region_types, regions, states = (materialize(dim, "dimension") for dim in (self.dim_region_type, self.dim_region, self.dim_state))
        return star.star_join(self.fact, region_types, regions, states)


def build_star(lake: DataFrame, states: DataFrame) -> Star:
    """Define the star schema over a lake without running anything."""
    return star_from_clean(clean_lake(lake, states))


def star_from_clean(cleaned: DataFrame) -> Star:
    """The fact and dimensions over an already cleaned table."""
    return Star(
        clean=cleaned,
        fact=star.fact(cleaned),
        dim_region=star.dim_region(cleaned),
        dim_region_type=star.dim_region_type(cleaned),
        dim_state=star.dim_state(cleaned),
    )


def checkpointed_star(lake: DataFrame, states: DataFrame) -> Star:
    """The star schema with the cleaned table computed once and stored.

    The fact and all three dimensions read the cleaned table, so without this the
    deduplication would run once per branch.  The table is written to the shared
    checkpoint folder, which also cuts the lineage: a lost executor does not
    recompute the cleaning from the lake.  A small lake is cleaned by all cores.  Metrics
    are stored as the lake has them, and only those that are read become decimals."""
    return star_from_clean(cleaned_columns(stored_survivors(spread(lake), states)))


MONTHLY_TABLES = ("clean", "fact")


def by_month(df: DataFrame) -> DataFrame:
    """Add the layout column `period_month`, the month of `period_begin`."""
    return df.withColumn("period_month", F.trunc(F.to_date("period_begin"), "month"))


def clean_months(lake: DataFrame, states: DataFrame) -> DataFrame:
    """The cleaned table over a lake with `period_month`, laid out for a write by month.

    Rows move while their metrics are still doubles, which take a third of the room of wide decimals."""
    return by_month(cleaned_columns(months_together(with_period_month(survivors_by_repeats(lake, states)))))


def read_star_table(spark, root: str, name: str) -> DataFrame:
    """A stored star table without its layout-only month column."""
    return spark.read.parquet(f"{root}/{name}").drop("period_month")


def write_star(lake: DataFrame, states: DataFrame, root: str) -> Star:
    """Write the cleaned table over a lake, the fact and the dimensions under `root`, each replaced in full.

    The cleaned table and the fact are stored by month of `period_begin`, so a load
    can later replace just the months it touches.  Later steps read the written
    tables, so the cleaning work runs once."""
    spark = lake.sparkSession
    replace_table(clean_months(lake, states), f"{root}/clean", partition_by=["period_month"])
    cleaned = read_star_table(spark, root, "clean")
    rebuilt = star_from_clean(cleaned)
    replace_table(by_month(rebuilt.fact), f"{root}/fact", partition_by=["period_month"])
    return Star(
        clean=cleaned,
        fact=read_star_table(spark, root, "fact"),
        dim_region=replace_table(rebuilt.dim_region, f"{root}/dim_region"),
        dim_region_type=replace_table(rebuilt.dim_region_type, f"{root}/dim_region_type"),
        dim_state=replace_table(rebuilt.dim_state, f"{root}/dim_state"),
    )


def report_frames(model: Star) -> dict[str, DataFrame]:
    """The four reports over a star schema, by table name."""
    joined = model.joined()
    out = {f"peak_report_{k}": reports.peak_report(joined, label) for k, label in reports.WINDOW_LABELS.items()}
    out["average_report_1w"] = reports.average_report(joined, "1 weeks")
    return out


def write_reports(model: Star, root: str) -> dict[str, DataFrame]:
    """Write the four reports under `root`, each replaced in full, and return them read back."""
    return {name: replace_table(df, f"{root}/{name}") for name, df in report_frames(model).items()}
