"""Writing tables so that readers never see half of a new version.

A table is a folder of Parquet files.  A new version is written beside the old one
and only swapped in by renames once every file of it is committed; the replaced
version stays beside the table under a `.replaced-*` name for rollback."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hearth.session import run_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a folder, from file-system metadata only."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def file_count(spark: SparkSession, path: str) -> int:
    """Number of data files under a folder (hidden and marker files excluded)."""
    fs, hpath = _fs(spark, path)
    files = fs.listFiles(hpath, True)
    n = 0
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            n += 1
    return n


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not rename {src} to {dst}")


def finish_swap(spark: SparkSession, path: str) -> None:
    """Complete a replacement of the table at `path` that stopped between its two renames.

    The old version is renamed away only after the new one is completely written.  So where
    the table is missing and both lie beside it under one id, the new one only needs its name."""
    fs, hpath = _fs(spark, path.rstrip("/"))
    if fs.exists(hpath) or hpath.getParent() is None or not fs.exists(hpath.getParent()):
        return
    beside = {status.getPath().getName() for status in fs.listStatus(hpath.getParent())}
    name = hpath.getName()
    for old in sorted(beside):
        new = old.replace(f"{name}.replaced-", f"{name}.staging-", 1)
        if old.startswith(f"{name}.replaced-") and new in beside:
            _rename(spark, f"{hpath.getParent()}/{new}", str(hpath))
            return


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as the new full version of the table at `path` and return it read back.

    The rows go to a staging folder first; the old version is renamed away only after
    the write has committed, so a failed run leaves the old table in place.  Files are
    compressed by zstd, as wide decimals take much more room otherwise."""
    spark, path = df.sparkSession, path.rstrip("/")
    token = uuid.uuid4().hex[:12]
    staging = f"{path}.staging-{token}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    if path_exists(spark, path):
        _rename(spark, path, f"{path}.replaced-{token}")
    _rename(spark, staging, path)
    return spark.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet to a new folder of the shared checkpoint folder and
    return it read back.

    This cuts the lineage like a checkpoint, so a lost executor never recomputes the
    upstream work, but computes the rows once and stores them columnar and
    compressed.  Spark's row checkpoint would compute them twice."""
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class WorkTables:
    """Intermediate tables of one job, in a new folder of the shared checkpoint folder.

    For steps that repeat: each version of a table replaces the last, so that the job needs
    room for two of them however many steps it takes."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, run_folder(spark, name)
        self.paths: dict[str, str] = {}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the table `name` and return it read back.  Its earlier version may be what `df`
        reads; it is deleted once the new one is complete."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        self.drop(name)
        self.paths[name] = path
        return self.spark.read.parquet(path)

    def drop(self, name: str) -> None:
        """Delete the table `name`, if this job has stored it."""
        if old := self.paths.pop(name, None):
            fs, hpath = _fs(self.spark, old)
            fs.delete(hpath, True)
