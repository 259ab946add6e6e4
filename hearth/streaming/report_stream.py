"""The weekly average report kept current while lake files arrive as a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.operators import reports
from hearth.plans.marts import Star, clean_months, star_from_clean
from hearth.plans.refresh import DIMENSION_KEYS, changed_keys, in_months, overwrite_months
from hearth.schema import FEED_COLUMNS, FEED_SCHEMA
from hearth.session import pin_utc
from hearth.sources.lake import months_together, with_period_month
from hearth.sources.tables import path_exists, replace_table

RECEIVED_SCHEMA = T.StructType([*FEED_SCHEMA, T.StructField("period_month", T.DateType()), T.StructField("batch", T.LongType())])


def _month() -> Column:
    return F.trunc(F.to_date("period_begin"), "month")


def stream_average_report(spark: SparkSession, lake_files: str, states: DataFrame, root: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Keep the weekly average report at `root/average_report_1w` current as lake files arrive.

    Deduplication groups never span two weeks, so each batch recleans only the months
    its rows fall in (the cleaned table is stored by month).  The dimensions are
    rebuilt from the stored cleaned table, and the report is rewritten for the
    batch's months plus every month holding a row whose region, region type or state
    gained or lost a dimension row, since a renamed region changes all its weeks.
    Months are replaced only when their new files are committed.  A replayed batch
    overwrites its own received rows, so nothing counts twice; progress lives in
    `root/checkpoint` and a restart resumes after the last finished batch.  Returns
    the report after the last batch, newest week first."""
    pin_utc(spark)
    received = f"{root}/received"
    clean_path = f"{root}/clean"
    report_path = f"{root}/average_report_1w"

    def update(batch: DataFrame, batch_id: int) -> None:
        # Stored by month, so that a batch reads what was received for its own months only.
        landed = months_together(with_period_month(batch)).withColumn("batch", F.lit(batch_id).cast("long"))
        landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period_month", "batch").parquet(received)
        # One value per calendar month, so the list stays small whatever the batch size.
        touched = [r[0] for r in batch.select(_month().alias("m")).distinct().collect()]
        if not touched:
            return
        rows = spark.read.schema(RECEIVED_SCHEMA).parquet(received).where(in_months(touched))
        overwrite_months(clean_months(rows.select(*FEED_COLUMNS), states), clean_path, touched)

        model: Star = star_from_clean(spark.read.parquet(clean_path).drop("period_month"))
        months = set(touched)
        for dim, key in DIMENSION_KEYS.items():
            fresh = getattr(model, dim)
            if path_exists(spark, f"{root}/{dim}"):
                changed = changed_keys(spark.read.parquet(f"{root}/{dim}"), fresh, key)
                hit = model.fact.join(changed, model.fact[key].eqNullSafe(changed[key]), "left_semi")
                months |= {r[0] for r in hit.select(_month().alias("m")).distinct().collect()}
            else:
                months |= {r[0] for r in model.fact.select(_month().alias("m")).distinct().collect()}
        report = reports.average_report(model.joined()).withColumn("period_month", _month())
        overwrite_months(months_together(report), report_path, sorted(months, key=lambda m: (m is None, m)))
        for dim in DIMENSION_KEYS:
            replace_table(getattr(model, dim), f"{root}/{dim}")

    query = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(lake_files)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(report_path).drop("period_month").orderBy(*reports.average_order())
