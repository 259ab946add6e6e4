"""The Parquet lake of stored feed rows, the state lookup and the consolidated table."""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.schema import FEED_COLUMNS, FEED_SCHEMA, STATES_SCHEMA
from hearth.sources.tables import finish_swap, folder_bytes, replace_table


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every task slot when the scan yields fewer partitions than that.

    A lake of many files already scans in parallel and is returned untouched; a
    single large file or row group would otherwise run every later narrow step in
    one task."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_lake(spark: SparkSession, path: str, skip_folder: str | None = None) -> DataFrame:
    """Read the lake with the fixed 40-column feed schema imposed on the files.

    Files in sub-folders (one per load) are included, except those under a folder
    named `skip_folder`; values are unchanged and NaN stays NaN.  A replacement of the
    lake that was stopped halfway is completed first."""
    finish_swap(spark, path)
    rows = spark.read.schema(FEED_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    if skip_folder:
        rows = rows.where(~F.col("_metadata.file_path").contains(f"/{skip_folder}/"))
    return rows.select(*FEED_COLUMNS)


def balance_files(df: DataFrame, n: int | None = None) -> DataFrame:
    """Rows spread evenly before a write: `n` round-robin partitions, or, without `n`,
    a rebalance that adaptive execution sizes to its advisory partition size."""
    return df.repartition(n) if n else df.hint("rebalance")


def append_lake(df: DataFrame, path: str, load_name: str) -> int:
    """Append rows to the lake at `path` as Parquet under `loads/load=<load_name>`.

    Writes nothing when there are no rows; returns the number of rows appended."""
    if df.isEmpty():
        return 0
    target = f"{path.rstrip('/')}/loads/load={load_name}"
    balance_files(df.select(*FEED_COLUMNS)).write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target).count()


def read_lake_if_present(spark: SparkSession, path: str, skip_folder: str | None = None) -> DataFrame:
    """The lake, or no rows when the folder does not exist yet (the first load).

    Only a missing path counts as a first load; any other failure is raised."""
    try:
        return read_lake(spark, path, skip_folder)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], FEED_SCHEMA)
        raise


def state_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The state lookup: code, name, Census region and division, text unchanged.

    Accepts the lookup as Parquet or as a CSV file with a header row."""
    if path.endswith(".csv"):
        return spark.read.schema(STATES_SCHEMA).option("header", "true").csv(path)
    return spark.read.schema(STATES_SCHEMA).parquet(path)


def with_period_month(lake: DataFrame) -> DataFrame:
    """Add `period_month`, the first day of the UTC calendar month of `period_begin`."""
    return lake.withColumn("period_month", F.trunc(F.to_date("period_begin"), "month"))


def months_together(rows: DataFrame) -> DataFrame:
    """Rows brought together by their `period_month`, for a write in one folder per month.

    A task writes a file for each month that it holds, so rows as a join or grouping leaves them would make
    as many files as tasks times months.  Adaptive execution spreads a large month over several tasks."""
    return rows.hint("rebalance", "period_month")


def consolidated_layout(lake: DataFrame) -> DataFrame:
    """Rows of the consolidated table in their written layout.

    Range partitioning on (period_month, region_name) lets a large month spread over
    many tasks while each task still writes few files, and sorting within partitions
    clusters every file by region name so Parquet statistics can skip row groups."""
    return (
        with_period_month(lake)
        .repartitionByRange("period_month", "region_name")
        .sortWithinPartitions("period_month", "region_name")
    )


def publish_consolidated(lake: DataFrame, path: str) -> DataFrame:
    """Replace the consolidated table at `path` with the lake, partitioned by month.

    Returns the table read back, `period_month` included."""
    return replace_table(consolidated_layout(lake), path, partition_by=["period_month"])


def read_consolidated(spark: SparkSession, path: str) -> DataFrame:
    """Read the consolidated table by path, dropping the layout-only `period_month`."""
    return spark.read.parquet(path).select(*FEED_COLUMNS)


def compact_lake(spark: SparkSession, path: str, target_file_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Rewrite the lake at `path` as fewer, larger files with the same rows.

    The number of output files follows from the folder's size on disk.  Partitions are
    merged without a shuffle, and the old files stay readable until the new version
    is complete."""
    files = max(1, math.ceil(folder_bytes(spark, path) / target_file_bytes))
    rows = read_lake(spark, path).coalesce(files)
    return replace_table(rows, path)


def lake_snapshot_as_of(lake: DataFrame, cutoff) -> DataFrame:
    """The lake as it stood at `cutoff`: rows loaded at or before it (NULL load times excluded)."""
    return lake.where(F.col("last_updated") <= F.lit(cutoff).cast("timestamp"))
