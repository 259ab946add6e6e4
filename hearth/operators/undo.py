"""Taking a bad load out of the lake and loading the landed files again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.ingest import candidate_stored, ingest
from hearth.schema import FEED_KEY
from hearth.sources.lake import read_lake
from hearth.sources.tables import materialize, replace_table


def undo_load(spark: SparkSession, lines: DataFrame, lake_path: str, loaded_at: int | None = None) -> DataFrame:
    """Remove the newest load from the lake at `lake_path`, load `lines` again, and say what became of its keys.

    A load's rows share their `last_updated`; `loaded_at` names another load by it, in microseconds since 1970.
    Returns one row for each feed key that was removed, NULL being equal to NULL: how many rows were removed, left and
    reloaded, and whether the key is lost.  The old lake stays readable until the new one is complete.
    After a stop, run it again with `loaded_at`: without it, the load before would be undone too."""
    lake, updated = read_lake(spark, lake_path), F.unix_micros("last_updated")
    if loaded_at is None:
        loaded_at = lake.agg(F.max(updated)).first()[0]
    bad = F.coalesce(updated == F.lit(loaded_at).cast("bigint"), F.lit(False))
    same_weeks = candidate_stored(lake, lake.where(bad), null_safe=True)
    keys = same_weeks.groupBy(*FEED_KEY).agg(F.count_if(bad).alias("rows_removed"), F.count_if(~bad).alias("rows_left"))
    keys = materialize(keys.where("rows_removed > 0"), "undone_keys")
    replace_table(lake.where(~bad), lake_path)
    appended, _ = ingest(spark, lines, lake_path)
    again = appended.groupBy(*[F.col(c).alias(f"_{c}") for c in FEED_KEY]).agg(F.count("*").alias("again"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FEED_KEY])
    found = keys.join(again, same, "left").select(*keys.columns, F.coalesce("again", F.lit(0)).alias("rows_reloaded"))
    return found.withColumn("lost", F.expr("rows_left = 0 AND rows_reloaded = 0"))
