"""Data tests: what must hold for the columns of a set of tables, and how often it doesn't.

A test is declared, not written: its kind, its column, and what that is held against.  All tests run,
whether or not others fail."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.star import DIM_REGION_SQL, DIM_REGION_TYPE_SQL, DIM_STATE_SQL, FACT_SQL


@dataclass(frozen=True)
class Constraint:
    """A test of one column.

    kind is 'not_null', 'unique', 'relationships' (every value is also in the column that `to` names as
    table and column) or 'accepted_values' (every value is one of `values`)."""

    table: str
    column: str
    kind: str
    to: tuple[str, str] | None = None
    values: tuple[str, ...] = ()


#: What the star schema promises.
MART_CONSTRAINTS = [
    *[Constraint(table, column, kind) for table, column in (("dim_region", "region_id"), ("dim_region_type", "region_type_id"), ("dim_state", "state_code"), ("fact", "unique_id")) for kind in ("not_null", "unique")],
    Constraint("fact", "region_id", "relationships", to=("dim_region", "region_id")),
    Constraint("fact", "region_type_id", "relationships", to=("dim_region_type", "region_type_id")),
    Constraint("fact", "state_code", "relationships", to=("dim_state", "state_code")),
    Constraint("dim_state", "state_code", "relationships", to=("states", "state_code_id")),
    Constraint("dim_region_type", "region_type", "accepted_values", values=("county", "metro")),
    Constraint("fact", "duration", "accepted_values", values=("1 weeks", "4 weeks", "12 weeks")),
]


def _values(tables: dict[str, DataFrame], table: str, column: str) -> DataFrame:
    """Each value of a column, NULL included, and how many rows have it.

    Every test of the column reads this same table, so Spark counts its values once."""
    return tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def _failures(tables: dict[str, DataFrame], test: Constraint) -> DataFrame:
    values = _values(tables, test.table, test.column)
    known = values.where("value IS NOT NULL")
    total = F.coalesce(F.sum("rows"), F.lit(0))
    if test.kind == "not_null":
        return values.where("value IS NULL").agg(total.alias("failures"))
    if test.kind == "unique":
        return known.where("rows > 1").agg(F.count(F.lit(1)).alias("failures"))
    if test.kind == "relationships":
        others = _values(tables, *test.to).select("value")
        return known.join(others, "value", "left_anti").agg(total.alias("failures"))
    if test.kind == "accepted_values":
        return known.where(~F.col("value").isin(*test.values)).agg(F.count(F.lit(1)).alias("failures"))
    raise ValueError(f"no such test: {test.kind}")


def check_tables(tables: dict[str, DataFrame], constraints: list[Constraint]) -> DataFrame:
    """One row for each test: table_name, column_name, test, failures and passed.

    failures counts rows for 'not_null' and 'relationships', and distinct values for 'unique' and
    'accepted_values'.  NULL fails only 'not_null'.  Text compares exactly."""
    rows = [
        _failures(tables, x).select(F.lit(x.table).alias("table_name"), F.lit(x.column).alias("column_name"), F.lit(x.kind).alias("test"), "failures", (F.col("failures") == 0).alias("passed"))
        for x in constraints
    ]
    return reduce(DataFrame.unionByName, rows)


_SQL = {"dim_region": DIM_REGION_SQL, "dim_region_type": DIM_REGION_TYPE_SQL, "dim_state": DIM_STATE_SQL, "fact": FACT_SQL, "states": "FROM states"}


def _failures_sql(test: Constraint) -> str:
    column, source = test.column, f"({_SQL[test.table]})"
    if test.kind == "not_null":
        return f"SELECT count(*) FROM {source} WHERE {column} IS NULL"
    if test.kind == "unique":
        return f"SELECT count(*) FROM (SELECT {column} FROM {source} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"
    if test.kind == "relationships":
        return f"SELECT count(*) FROM {source} WHERE {column} NOT IN (SELECT {test.to[1]} FROM ({_SQL[test.to[0]]}) WHERE {test.to[1]} IS NOT NULL)"
    return f"SELECT count(DISTINCT {column}) FROM {source} WHERE {column} NOT IN {test.values}"


# DuckDB statement of the results for MART_CONSTRAINTS, over `market_history` and `states`.
MART_TESTS_SQL = " UNION ALL ".join(
    f"SELECT '{x.table}' AS table_name, '{x.column}' AS column_name, '{x.kind}' AS test, failures, failures = 0 AS passed FROM ({_failures_sql(x)}) AS found (failures)" for x in MART_CONSTRAINTS
)
