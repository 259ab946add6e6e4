"""Star schema: three dimensions and the fact, and the join that reassembles them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.columns import SURROGATE_NULL, surrogate_key
from hearth.schema import FACT_COLUMNS

# Parts of the fact's surrogate id; windows that start together share it.
UNIQUE_ID_PARTS = ["period_begin", "state_code", "region_id"]


# Cleaned columns that only the dimensions carry.
DESCRIPTOR_COLUMNS = ["region_type", "region_name", "state_name", "region", "division"]


def _distinct(clean: DataFrame, cols: list[str], order_by: str, ordered: bool) -> DataFrame:
    rows = clean.select(*cols).distinct()
    return rows.orderBy(F.col(order_by).asc_nulls_first()) if ordered else rows


def dim_region(clean: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct (region_id, region_name) pairs; an id with two names gives two rows.

    With `ordered`, rows come by region name."""
    return _distinct(clean, ["region_id", "region_name"], "region_name", ordered)


def dim_region_type(clean: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct (region_type_id, region_type) pairs; with `ordered`, by region type."""
    return _distinct(clean, ["region_type_id", "region_type"], "region_type", ordered)


def dim_state(clean: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct states seen in the data; unknown codes appear with NULL descriptors.

    With `ordered`, rows come by state code."""
    return _distinct(clean, ["state_code", "state_name", "region", "division"], "state_code", ordered)


def drop_descriptors(df: DataFrame) -> DataFrame:
    """Remove the descriptor columns that the dimensions hold."""
    return df.drop(*DESCRIPTOR_COLUMNS)


def fact(clean: DataFrame, id_parts: list[str] = UNIQUE_ID_PARTS) -> DataFrame:
    """One row per cleaned row: a hashed surrogate id first, descriptors dropped."""
    keyed = clean.withColumn("unique_id", surrogate_key(*[F.col(c) for c in id_parts]))
    return drop_descriptors(keyed).select(*FACT_COLUMNS)


def star_join(
    fact_rows: DataFrame,
    region_types: DataFrame,
    regions: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Rejoin the fact to its dimensions by plain equality, keeping unmatched fact rows.

    A fact row gets one output row per matching combination, so an id known under
    two names appears under both.  Dimensions read from storage are broadcast if their
    files are small enough; a larger one stays a shuffle join."""
    t = region_types.alias("t")
    r = regions.alias("r")
    s = states.select("state_code", "state_name").alias("s")
    f = fact_rows.alias("f")
    return (
        f.join(t, F.col("f.region_type_id") == F.col("t.region_type_id"), "left")
        .join(r, F.col("f.region_id") == F.col("r.region_id"), "left")
        .join(s, F.col("f.state_code") == F.col("s.state_code"), "left")
        .select(
            *[F.col(f"f.{c}") for c in FACT_COLUMNS],
            F.col("t.region_type"),
            F.col("r.region_name"),
            F.col("s.state_name"),
        )
    )


def _cleaned_sql() -> str:
    from hearth.operators.staging import CLEANED_ROWS_SQL

    return CLEANED_ROWS_SQL


# DuckDB statements of the star schema, over `market_history` and `states`.
DIM_REGION_SQL = f"SELECT DISTINCT region_id, region_name FROM ({_cleaned_sql()})"
DIM_REGION_TYPE_SQL = f"SELECT DISTINCT region_type_id, region_type FROM ({_cleaned_sql()})"
DIM_STATE_SQL = f"SELECT DISTINCT state_code, state_name, region, division FROM ({_cleaned_sql()})"
FACT_SQL = f"""
SELECT md5(concat_ws('-',
         coalesce(strftime(period_begin, '%Y-%m-%d %H:%M:%S'), '{SURROGATE_NULL}'),
         coalesce(state_code, '{SURROGATE_NULL}'),
         coalesce(CAST(region_id AS VARCHAR), '{SURROGATE_NULL}'))) AS unique_id,
       {', '.join(FACT_COLUMNS[1:])}
FROM ({_cleaned_sql()})
"""
STAR_JOIN_SQL = f"""
SELECT f.*, t.region_type, r.region_name, s.state_name
FROM ({FACT_SQL}) f
LEFT JOIN ({DIM_REGION_TYPE_SQL}) t ON f.region_type_id = t.region_type_id
LEFT JOIN ({DIM_REGION_SQL}) r ON f.region_id = r.region_id
LEFT JOIN (SELECT DISTINCT state_code, state_name FROM ({DIM_STATE_SQL})) s ON f.state_code = s.state_code
"""
