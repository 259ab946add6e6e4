"""The insert-only load: which landed rows are new to the lake, per file and in total.

Files load one at a time in landing order, so a row is new when its key is in
neither the lake nor an earlier file.  That is the same as: its key is not in the
lake and its file is the first landed file holding the key.  Rows with a NULL key
part never match under plain equality and are always appended.  Expressed this way
the whole batch needs one anti join and one grouping, not one job per file."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.schema import FEED_COLUMNS, FEED_KEY, FEED_METRICS, FEED_SCHEMA
from hearth.sources.feed import read_feed
from hearth.sources.lake import read_lake_if_present
from hearth.sources.tables import materialize, replace_table


def _has_null_key() -> Column:
    out = F.lit(False)
    for c in FEED_KEY:
        out = out | F.col(c).isNull()
    return out


def stored_keys(lake: DataFrame) -> DataFrame:
    """The key columns of the lake, renamed so they can sit beside incoming rows."""
    return lake.select(*[F.col(c).alias(f"_s_{c}") for c in FEED_KEY])


def period_window(incoming: DataFrame):
    """Least and greatest incoming `period_end` in microseconds since 1970 (one small aggregate).

    As numbers they mean the same in every time zone; as Python times they'd take the local one."""
    micros = F.unix_micros("period_end")
    row = incoming.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    return row["lo"], row["hi"]


def candidate_stored(lake: DataFrame, incoming: DataFrame, null_safe: bool = False) -> DataFrame:
    """Stored rows that can share a key with an incoming row.

    A matching key has its `period_end` inside the incoming rows' range, so only
    that range of the lake is read; Parquet statistics skip files of older weeks,
    which is most of an append-only lake.  NULL period ends are kept when NULLs match."""
    lo, hi = period_window(incoming)
    if lo is None:
        in_range = F.lit(False)
    else:
        in_range = F.col("period_end").between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi)))
    if null_safe:
        in_range = in_range | F.col("period_end").isNull()
    return lake.where(in_range)


def _unseen(incoming: DataFrame, lake: DataFrame, null_safe: bool) -> DataFrame:
    keys = stored_keys(candidate_stored(lake, incoming, null_safe))
    conds = [
        incoming[c].eqNullSafe(keys[f"_s_{c}"]) if null_safe else incoming[c] == keys[f"_s_{c}"]
        for c in FEED_KEY
    ]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return incoming.join(keys, cond, "left_anti")


def new_records(incoming: DataFrame, lake: DataFrame, null_safe: bool = False) -> DataFrame:
    """Incoming rows whose feed key equals the key of no stored row, all taken as one batch.

    With `null_safe`, NULL key parts match NULL, so key-less rows are not re-added."""
    return _unseen(incoming, lake, null_safe)


def appended_rows(incoming: DataFrame, lake: DataFrame, null_safe: bool = False) -> DataFrame:
    """Rows a file-by-file insert-only load appends, for incoming rows carrying
    `file_name` and `landed_at` (files load in (landed_at, file_name) order).

    Repeats within one file are all appended; a key already stored, or held by an
    earlier file, is not appended again."""
    order = F.struct(F.col("landed_at"), F.col("file_name"))
    candidates = _unseen(incoming, lake, null_safe).withColumn("_load_order", order)
    if not null_safe:
        always = candidates.where(_has_null_key())
        candidates = candidates.where(~_has_null_key())
    first = candidates.groupBy(*FEED_KEY).agg(F.min("_load_order").alias("_first_load"))
    c, f = candidates.alias("c"), first.alias("f")
    cond = None
    for k in FEED_KEY:
        part = F.col(f"c.{k}").eqNullSafe(F.col(f"f.{k}")) if null_safe else F.col(f"c.{k}") == F.col(f"f.{k}")
        cond = part if cond is None else cond & part
    winners = c.join(f, cond).where(F.col("c._load_order") == F.col("f._first_load")).select("c.*")
    out = winners if null_safe else winners.unionByName(always)
    return out.drop("_load_order")


def load_counts(files: DataFrame, incoming: DataFrame, appended: DataFrame) -> DataFrame:
    """Per landed file of `files`: rows extracted and rows appended to the lake, 0 for a mere header."""
    extracted = incoming.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_extracted"))
    new = appended.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_new"))
    counted = files.select("file_name").distinct().join(extracted, "file_name", "left").join(new, "file_name", "left")
    return counted.select("file_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_extracted", "rows_new")])


APPENDED_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("file_name", T.StringType(), True)])


def _counts_of_files(names: list[str]) -> list[Column]:
    """Counts of the rows of each file, to be taken while rows pass by."""
    return [F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col("file_name") == name).alias(f"file_{i}") for i, name in enumerate(names)]]


def ingest(spark: SparkSession, lines: DataFrame, lake_path: str, null_safe: bool = False,
           load_id: str | None = None):
    """Append landed feed rows with unseen keys to the lake at `lake_path`.

    Returns `(appended, counts)`: the appended rows read back (40 feed columns and
    `file_name`) and rows extracted and new per file.  Both are counted while the rows are
    written, and stored beside the lake (see `read_load_counts`).  Only a missing lake means a
    first load; an unreadable lake fails the write and nothing is appended.  The new
    rows go to one folder `loads/load=<id>` inside the lake, one sub-folder per source file,
    committed by a single write, so a rerun appends no stored non-NULL key again.

    With a `load_id` the load folder is named by it: running the same load again
    (say, a stream batch replayed after a failure) ignores and replaces that folder's
    earlier output instead of adding to it."""
    lake_path = lake_path.rstrip("/")
    if load_id is None:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        load_id, mode = f"{stamp}-{uuid.uuid4().hex[:8]}", "errorifexists"
        lake = read_lake_if_present(spark, lake_path)
    else:
        mode = "overwrite"
        lake = read_lake_if_present(spark, lake_path, skip_folder=f"load={load_id}")
    load_dir = f"{lake_path}/loads/load={load_id}"
    # One name per landed file.
    names = [r.file_name for r in lines.select("file_name").distinct().collect()]
    extracted, new = Observation("rows_extracted"), Observation("rows_new")
    incoming = read_feed(lines, keep=("file_name", "landed_at")).observe(extracted, *_counts_of_files(names))
    appended = appended_rows(materialize(incoming, "landed_rows"), lake, null_safe)
    # Counted after the last shuffle, where a lost executor makes no row pass twice.
    writing = appended.select(*FEED_COLUMNS, "file_name").hint("rebalance", "file_name").observe(new, *_counts_of_files(names))
    writing.write.mode(mode).partitionBy("file_name").parquet(load_dir)
    counts = spark.createDataFrame(
        [(name, extracted.get[f"file_{i}"], new.get[f"file_{i}"]) for i, name in enumerate(names)], "file_name string, rows_extracted bigint, rows_new bigint"
    )
    counts.coalesce(1).write.mode(mode).parquet(f"{lake_path}.load_counts/load={load_id}")
    return spark.read.schema(APPENDED_SCHEMA).parquet(load_dir), counts


def read_load_counts(spark: SparkSession, lake_path: str) -> DataFrame:
    """(load, file_name, rows_extracted, rows_new) of every load into the lake at `lake_path`."""
    return spark.read.schema("file_name string, rows_extracted bigint, rows_new bigint, load string").parquet(f"{lake_path.rstrip('/')}.load_counts")


def read_loads(spark: SparkSession, lake_path: str, name: str = "") -> DataFrame:
    """Every row appended by loads into the lake at `lake_path` whose names begin with `name`, with its
    source file; no rows if there are no such loads, or none that a compaction left in place."""
    loads = f"{lake_path.rstrip('/')}/loads"
    try:
        rows = spark.read.schema(APPENDED_SCHEMA).option("basePath", loads).parquet(f"{loads}/load={name}*")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], APPENDED_SCHEMA)
    return rows.select(*FEED_COLUMNS, "file_name")


def revised_rows(incoming: DataFrame, lake: DataFrame) -> DataFrame:
    """Incoming rows with a complete key that is stored, listing the metric columns whose
    value differs from at least one stored row with that key (NULL equals NULL)."""
    metrics = [name for m in FEED_METRICS for name in (m, m + "_yoy")]
    inc = incoming.where(~_has_null_key()).alias("i")
    st = candidate_stored(lake, incoming).select(*FEED_KEY, *metrics).alias("s")
    cond = None
    for k in FEED_KEY:
        part = F.col(f"i.{k}") == F.col(f"s.{k}")
        cond = part if cond is None else cond & part
    pairs = inc.join(st, cond)
    flags = [F.max((~F.col(f"i.{m}").eqNullSafe(F.col(f"s.{m}"))).cast("int")).alias(m) for m in metrics]
    per_row = pairs.groupBy(
        F.col("i.file_name").alias("file_name"),
        F.col("i.line_number").alias("line_number"),
        *[F.col(f"i.{k}").alias(k) for k in FEED_KEY],
    ).agg(*flags)
    changed = F.filter(
        F.array(*[F.when(F.col(m) == 1, F.lit(m)) for m in metrics]), lambda x: x.isNotNull()
    )
    return (
        per_row.select("file_name", "line_number", *FEED_KEY, changed.alias("changed_columns"))
        .where(F.size("changed_columns") > 0)
        .select("file_name", "line_number", "period_begin", "period_end", "region_id", "duration", "changed_columns")
    )


def merged_lake(lake: DataFrame, incoming: DataFrame) -> DataFrame:
    """Lake rows merged with incoming rows (carrying `landed_at`, `file_name`,
    `line_number`) so each complete key holds its newest version.

    Newest `last_updated` wins (NULL lowest); ties go to incoming rows, then later
    landing, then later lines, then the first row in ascending order of all columns.
    Rows with a NULL key part are all kept.  Only keys that arrive again or are
    stored more than once take part in the ranking; every other stored row passes
    through an anti join against those keys.  They are stored first, so that the planner knows
    whether they are few enough to broadcast; then only the four key columns of the lake are shuffled.
    If they aren't, its rows with a key are shuffled once for both joins."""
    keyed_in = incoming.where(~_has_null_key())
    keyed = lake.where(~_has_null_key())
    repeated = keyed.groupBy(*FEED_KEY).count().where(F.col("count") > 1)
    contested = materialize(keyed_in.select(*FEED_KEY).unionByName(repeated.select(*FEED_KEY)).distinct(), "contested_keys")
    untouched = keyed.join(contested, FEED_KEY, "left_anti").select(*FEED_COLUMNS)
    touched = keyed.join(contested, FEED_KEY, "left_semi").select(
        *FEED_COLUMNS,
        F.lit(0).alias("_from_file"),
        F.lit(None).cast("timestamp").alias("_landed_at"),
        F.lit(None).cast("string").alias("_file_name"),
        F.lit(None).cast("bigint").alias("_line_number"),
    )
    fresh = keyed_in.select(
        *FEED_COLUMNS,
        F.lit(1).alias("_from_file"),
        F.col("landed_at").alias("_landed_at"),
        F.col("file_name").alias("_file_name"),
        F.col("line_number").alias("_line_number"),
    )
    order = [
        F.col("last_updated").desc_nulls_last(),
        F.col("_from_file").desc(),
        F.col("_landed_at").desc_nulls_last(),
        F.col("_line_number").desc_nulls_last(),
        F.col("_file_name").desc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in FEED_COLUMNS]
    w = Window.partitionBy(*FEED_KEY).orderBy(*order)
    winners = (
        touched.unionByName(fresh)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*FEED_COLUMNS)
    )
    keyless = [rows.where(_has_null_key()).select(*FEED_COLUMNS) for rows in (lake, incoming)]
    return untouched.unionByName(winners).unionByName(keyless[0]).unionByName(keyless[1])


def upsert_lake(spark: SparkSession, lines: DataFrame, lake_path: str) -> DataFrame:
    """Merge landed feed lines into the lake at `lake_path` so each key holds its newest
    version, and return the new lake.

    The merged rows are written beside the lake and swapped in only once complete."""
    incoming = read_feed(lines, keep=("file_name", "landed_at", "line_number"))
    merged = merged_lake(read_lake_if_present(spark, lake_path), incoming)
    replace_table(merged, lake_path)
    return read_lake_if_present(spark, lake_path)
