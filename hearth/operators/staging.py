"""Staging and cleaning: from stored lake rows to the deduplicated cleaned table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.columns import place_name, state_code, to_decimal, utc_wall_clock
from hearth.schema import (
    CLEAN_COLUMNS,
    CLEAN_KEY,
    FEED_NAME_OF,
    STAGED_COLUMNS,
    staged_type,
)
from hearth.schema import DECIMAL
from hearth.sources.tables import materialize


def staged_column(name: str) -> Column:
    """Expression of staged column `name` over the stored feed columns."""
    src = F.col(FEED_NAME_OF[name])
    kind = staged_type(name)
    if name in ("period_begin", "period_end"):
        expr = utc_wall_clock(src)
    elif kind == DECIMAL:
        expr = to_decimal(src)
    elif kind.typeName() == "long":
        expr = src.cast("bigint")
    else:
        expr = src
    return expr.alias(name)


def standardize(lake: DataFrame) -> DataFrame:
    """Cast, rename and reorder the 40 feed columns into the staged layout.

    Period bounds become UTC wall-clock times without zone, ids and counts 64-bit
    integers, and the other metrics decimal(38,9).  Every row is kept."""
    return lake.select(*[staged_column(name) for name in STAGED_COLUMNS])


def parse_region(df: DataFrame) -> DataFrame:
    """Replace `region_name` by its place part and add `state_code`, both from the packed name."""
    return df.withColumns({
        "state_code": state_code(F.col("region_name")),
        "region_name": place_name(F.col("region_name")),
    })


def region_name_parts(lake: DataFrame) -> DataFrame:
    """One row per distinct stored region name (NULL included) with its two parsed parts."""
    names = lake.select(F.col("region_name").alias("raw_name")).distinct()
    return names.select(
        "raw_name",
        place_name(F.col("raw_name")).alias("region_name"),
        state_code(F.col("raw_name")).alias("state_code"),
    )


def require_active_listings(df: DataFrame) -> DataFrame:
    """Rows whose listing count is known; zero is kept."""
    return df.where(F.col("active_listings").isNotNull())


def require_state_code(df: DataFrame) -> DataFrame:
    """Rows whose name carried a state code; empty and unknown codes are kept."""
    return df.where(F.col("state_code").isNotNull())


def enrich_state(df: DataFrame, states: DataFrame) -> DataFrame:
    """Attach the state's name, Census region and division by exact code, NULL when unknown.

    The lookup is tiny; the planner broadcasts it after checking its size on disk."""
    lookup = states.select("state_code_id", "state_name", "region", "division")
    return df.join(lookup, df["state_code"] == lookup["state_code_id"], "left").drop("state_code_id")


def enriched(staged: DataFrame, states: DataFrame) -> DataFrame:
    """Cleaned rows before deduplication.

    Keeps rows with listings, splits the name, attaches the state's name, region and
    division by exact code (NULL when unknown) and drops names without a state code."""
    rows = require_state_code(parse_region(require_active_listings(staged)))
    return enrich_state(rows, states).select(*CLEAN_COLUMNS)


def survivor_order() -> list:
    """Total order that picks the surviving row of a duplicate group.

    Latest load first, then the smallest region id, then the smallest remaining
    columns in output order; NULLs last throughout."""
    rest = [c for c in CLEAN_COLUMNS if c not in CLEAN_KEY and c not in ("last_updated", "region_id")]
    return (
        [F.col("last_updated").desc_nulls_last(), F.col("region_id").asc_nulls_last()]
        + [F.col(c).asc_nulls_last() for c in rest]
    )


def deduplicate(rows: DataFrame, keys: list[str] = CLEAN_KEY, order: list | None = None) -> DataFrame:
    """Keep one row per key, the first in `order`.

    Spark plans a partial top-1 per key before the shuffle, so a key repeated on many
    rows sends at most one row per map task across the network."""
    order = order or survivor_order()
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        rows.withColumn("_survivor", F.row_number().over(w))
        .where(F.col("_survivor") == 1)
        .drop("_survivor")
    )


def clean(staged: DataFrame, states: DataFrame) -> DataFrame:
    """The cleaned table from staged rows: 44 columns, one row per deduplication key."""
    return deduplicate(enriched(staged, states))


def _as_decimal_order(c: str) -> Column:
    # Orders a double exactly as its decimal(38,9) value orders: rounded to nine
    # places the same way, NaN and infinities as NULL; yet it stays an 8-byte double.
    x = F.col(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(F.round(x, 9))


def _candidate_rows(lake: DataFrame, states: DataFrame) -> DataFrame:
    """The stored rows that may survive, with parsed names and state data."""
    return enrich_state(require_state_code(parse_region(require_active_listings(lake))), states)


def surviving_rows(lake: DataFrame, states: DataFrame, keys: list[str] = CLEAN_KEY) -> DataFrame:
    """The stored rows that the cleaned table keeps, with parsed names and state data, metrics still as stored.

    `keys` are the columns by which rows count as duplicates."""
    return _first_rows(_candidate_rows(lake, states), keys)


def survivors_by_repeats(lake: DataFrame, states: DataFrame) -> DataFrame:
    """The same rows as `surviving_rows`, for a lake in which few rows share their key.

    Repeated keys are found and stored first.  The planner then knows whether they are few enough to broadcast; if so,
    only rows that share their key with others are shuffled whole, and of all others no more than the key."""
    rows = _candidate_rows(lake, states)
    repeated = rows.groupBy(*CLEAN_KEY).count().where("count > 1").select(*[F.col(c).alias(f"_{c}") for c in CLEAN_KEY])
    repeated = materialize(repeated, "repeated_keys")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CLEAN_KEY])
    first = _first_rows(rows.join(repeated, same, "left_semi"), CLEAN_KEY)
    return rows.join(repeated, same, "left_anti").unionByName(first)


def stored_survivors(lake: DataFrame, states: DataFrame) -> DataFrame:
    """The rows of `survivors_by_repeats`, stored."""
    return materialize(survivors_by_repeats(lake, states), "clean")


def _first_rows(joined: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, the first in the order of survivors.  Few rows share their key, load and region id
    with another; only those are told apart by the remaining columns, after the shuffle."""
    rest = [c for c in CLEAN_COLUMNS if c not in CLEAN_KEY and c not in ("last_updated", "region_id")]
    doubles = {name for name, kind in joined.dtypes if kind == "double"}
    newest = Window.partitionBy(*keys).orderBy(F.col("last_updated").desc_nulls_last(), F.col("region_id").asc_nulls_last())
    first = joined.withColumn("_place", F.rank().over(newest)).where(F.col("_place") == 1)
    tied = first.withColumn("_tied", F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1)
    order = []
    for c in rest:
        src = FEED_NAME_OF.get(c, c)
        order.append(F.when(F.col("_tied"), _as_decimal_order(src) if src in doubles else F.col(src)).asc_nulls_last())
    return deduplicate(tied, keys, order).drop("_place", "_tied")


def cleaned_columns(survivors: DataFrame) -> DataFrame:
    """The 44 cleaned columns of surviving rows."""
    added = ("state_code", "state_name", "region", "division")
    return survivors.select(*[F.col(c) if c in added else staged_column(c) for c in CLEAN_COLUMNS])


def clean_lake(lake: DataFrame, states: DataFrame, keys: list[str] = CLEAN_KEY) -> DataFrame:
    """The cleaned table straight from stored rows; equal to `clean(standardize(lake), states)`.

    Parsing, filtering, the state join and the deduplication run on the stored
    doubles, and the decimal(38,9) casts happen after the shuffle.  Wide decimals
    are the costliest values to move, so the shuffle carries 8-byte doubles, ordered
    exactly as their decimals would be.  `keys` are the columns by which rows count as
    duplicates."""
    return cleaned_columns(surviving_rows(lake, states, keys))


def dedup_collisions(staged: DataFrame, states: DataFrame) -> DataFrame:
    """Groups of pre-deduplication rows that the cleaning step collapses into one row.

    Reports the seven key values, the group's row count and its distinct region ids."""
    return (
        enriched(staged, states)
        .groupBy(*CLEAN_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("region_id")).alias("region_ids"),
        )
        .where(F.col("rows") > 1)
    )


def _duck_staged_select() -> str:
    cols = []
    for name in STAGED_COLUMNS:
        src = FEED_NAME_OF[name]
        kind = staged_type(name)
        if name in ("period_begin", "period_end"):
            cols.append(f"timezone('UTC', {src}) AS {name}")
        elif kind == DECIMAL:
            cols.append(
                f"CASE WHEN isnan({src}) OR isinf({src}) THEN NULL "
                f"ELSE CAST({src} AS DECIMAL(38,9)) END AS {name}"
            )
        elif kind.typeName() == "long":
            cols.append(f"CAST({src} AS BIGINT) AS {name}")
        else:
            cols.append(f"{src} AS {name}")
    return ",\n  ".join(cols)


# DuckDB statement of the staged lake, over the stored table `market_history`.
STAGED_ROWS_SQL = f"SELECT\n  {_duck_staged_select()}\nFROM market_history"

# DuckDB expressions for the two parts of a packed region name (RE2 has no Unicode \s).
_DUCK_SPACE = r"[\s\x0B\x{85}\p{Z}]"
_DUCK_PLACE_NAME = "split_part(@, ',', 1)"
_DUCK_STATE_CODE = (
    "CASE WHEN strpos(@, ',') = 0 THEN NULL ELSE "
    f"regexp_replace(substring(string_split(@, ',')[2], 1, 3), '^{_DUCK_SPACE}+|{_DUCK_SPACE}+$', '', 'g') END"
)


def duck_place_name(column: str) -> str:
    return _DUCK_PLACE_NAME.replace("@", column)


def duck_state_code(column: str) -> str:
    return _DUCK_STATE_CODE.replace("@", column)

# DuckDB statement of the distinct region names and their parsed parts.
REGION_NAME_PARTS_SQL = (
    "SELECT raw_name, "
    + duck_place_name("raw_name") + " AS region_name, "
    + duck_state_code("raw_name") + " AS state_code "
    + "FROM (SELECT DISTINCT region_name AS raw_name FROM market_history)"
)

_REST = [c for c in CLEAN_COLUMNS if c not in CLEAN_KEY and c not in ("last_updated", "region_id")]

# DuckDB statement of the cleaned table (rows before deduplication, then the survivors).
ENRICHED_ROWS_SQL = f"""
SELECT {', '.join('h.' + c if c not in ('state_name', 'region', 'division') else 's.' + c for c in CLEAN_COLUMNS)}
FROM (
  SELECT * REPLACE ({duck_place_name('region_name')} AS region_name),
         {duck_state_code('region_name')} AS state_code
  FROM ({STAGED_ROWS_SQL}) WHERE active_listings IS NOT NULL
) h
LEFT JOIN states s ON h.state_code = s.state_code_id
WHERE h.state_code IS NOT NULL
"""

CLEANED_ROWS_SQL = f"""
SELECT * FROM ({ENRICHED_ROWS_SQL})
QUALIFY row_number() OVER (
  PARTITION BY {', '.join(CLEAN_KEY)}
  ORDER BY last_updated DESC NULLS LAST, region_id ASC NULLS LAST, {', '.join(c + ' ASC NULLS LAST' for c in _REST)}
) = 1
"""

# DuckDB statement of the duplicate groups the cleaning step collapses.
DEDUP_COLLISIONS_SQL = f"""
SELECT {', '.join(CLEAN_KEY)}, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(region_id) FILTER (WHERE region_id IS NOT NULL))), []) AS region_ids
FROM ({ENRICHED_ROWS_SQL})
GROUP BY ALL HAVING count(*) > 1
"""
