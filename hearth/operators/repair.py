"""Repairing the stored lake: rows without a complete key, which every load appends again, and repeated keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.staging import deduplicate
from hearth.schema import FEED_COLUMNS, FEED_KEY
from hearth.sources.lake import read_lake
from hearth.sources.tables import materialize, replace_table

# What tells a missing part of the key: the columns that rows must share to lend each other theirs.
LENDERS = {
    "region_id": ["region_type", "region_name"],
    "period_begin": ["period_end", "duration"],
    "period_end": ["period_begin", "duration"],
    "duration": ["period_begin", "period_end"],
}


def _missing(columns: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def filled_keys(lake: DataFrame) -> DataFrame:
    """Rows of the lake with a missing key part, and for each part `_<part>`: its value, or the one that can be told.

    A part can be told if all rows that share its LENDERS and have the part have the same one.  Only
    stored values count, not ones that were filled in.  NULL is shared with nothing."""
    rows = lake.where(_missing(FEED_KEY))
    for part, shared in LENDERS.items():
        known = lake.where(F.col(part).isNotNull() & ~_missing(shared)).groupBy(*[F.col(c).alias(f"_of_{c}") for c in shared])
        known = known.agg(F.min(part).alias("_least"), F.max(part).alias("_most")).where("_least = _most")
        same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_of_{c}") for c in shared])
        rows = rows.join(known, F.col(part).isNull() & same, "left").withColumn(f"_{part}", F.coalesce(part, "_least")).select(*rows.columns, f"_{part}")
    return rows


def repaired_lake(lake: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lake with one row for each feed key, and the rows that can't have one, as they are.

    Missing key parts are filled in where other rows tell them.  Of rows with the same key the newest load's stays (NULL is the
    oldest), then the first in ascending order of all columns.  Only rows whose key repeats are
    compared; of all others, no more than the key is shuffled."""
    filled = materialize(filled_keys(lake), "filled_keys")
    open_keys = _missing([f"_{c}" for c in FEED_KEY])
    told = filled.where(~open_keys).select(*[F.col(f"_{c}").alias(c) if c in FEED_KEY else F.col(c) for c in FEED_COLUMNS])
    whole = lake.where(~_missing(FEED_KEY)).select(*FEED_COLUMNS).unionByName(told)
    repeated = materialize(whole.groupBy(*FEED_KEY).count().where("count > 1").select(*FEED_KEY), "repeated_keys")
    order = [F.col("last_updated").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in FEED_COLUMNS]]
    single = deduplicate(whole.join(repeated, FEED_KEY, "left_semi").select(*FEED_COLUMNS), FEED_KEY, order)
    return whole.join(repeated, FEED_KEY, "left_anti").select(*FEED_COLUMNS).unionByName(single), filled.where(open_keys).select(*FEED_COLUMNS)


def repair_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """Repair the lake at `lake_path` and return it; rows without a key that can be told go to `<lake_path>.set_aside`.

    The old lake stays readable until the repaired one is complete.  If the run stops in between, the
    lake is as it was, and running it again repairs it."""
    lake_path = lake_path.rstrip("/")
    repaired, aside = repaired_lake(read_lake(spark, lake_path))
    replace_table(aside, f"{lake_path}.set_aside")
    replace_table(repaired, lake_path)
    return read_lake(spark, lake_path)
