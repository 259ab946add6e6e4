"""Versions of regions over invented weeks, and data tests that find planted faults."""

import datetime as dt

import pytest

from hearth.operators.constraints import MART_CONSTRAINTS, check_tables


def day(week):
    return dt.datetime(2024, 1, 7) + dt.timedelta(weeks=week)


@pytest.fixture
def marts(spark):
    """A small star schema that passes every test."""
    return {
        "dim_region": [(1, "A"), (2, "B")],
        "dim_region_type": [(2, "metro"), (5, "county")],
        "dim_state": [("TX",), ("CA",)],
        "states": [("TX",), ("CA",), ("NM",)],
        "fact": [("a", 1, 2, "TX", "1 weeks"), ("b", 2, 5, "CA", "12 weeks"), ("c", None, None, None, None)],
    }


SCHEMAS = {
    "dim_region": "region_id long, region_name string",
    "dim_region_type": "region_type_id long, region_type string",
    "dim_state": "state_code string",
    "states": "state_code_id string",
    "fact": "unique_id string, region_id long, region_type_id long, state_code string, duration string",
}

# Rows added to one table, and the only test they fail, with its failures.
FAULTS = [
    ("dim_region", [(None, "C"), (None, "D")], "region_id", "not_null", 2),
    ("dim_region", [(1, "Z"), (1, "Y")], "region_id", "unique", 1),
    ("dim_region_type", [(None, "metro")], "region_type_id", "not_null", 1),
    ("dim_region_type", [(2, "metro")], "region_type_id", "unique", 1),
    ("dim_region_type", [(6, "Metro"), (7, "Metro"), (8, "metro ")], "region_type", "accepted_values", 2),
    ("dim_state", [(None,)], "state_code", "not_null", 1),
    ("dim_state", [("TX",), ("CA",)], "state_code", "unique", 2),
    ("dim_state", [("tx",)], "state_code", "relationships", 1),
    ("fact", [(None, 1, 2, "TX", "1 weeks")], "unique_id", "not_null", 1),
    ("fact", [("a", 1, 2, "TX", "1 weeks")], "unique_id", "unique", 1),
    ("fact", [("x", 9, 2, "TX", "1 weeks"), ("y", 9, 2, "TX", "1 weeks")], "region_id", "relationships", 2),
    ("fact", [("x", 1, 9, "TX", "1 weeks")], "region_type_id", "relationships", 1),
    ("fact", [("x", 1, 2, "NM", "1 weeks")], "state_code", "relationships", 1),
    ("fact", [("x", 1, 2, "TX", "2 weeks"), ("y", 1, 2, "TX", "2 weeks")], "duration", "accepted_values", 1),
]


def run(spark, marts):
    tables = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in marts.items()}
    found = {(r.table_name, r.column_name, r.test): (r.failures, r.passed) for r in check_tables(tables, MART_CONSTRAINTS).collect()}
    assert len(found) == len(MART_CONSTRAINTS) == 14
    return {test: failures for test, (failures, passed) in found.items() if not passed}


def test_each_test_finds_its_fault(spark, marts):
    assert run(spark, marts) == {}
    for table, rows, column, test, failures in FAULTS:
        assert run(spark, marts | {table: marts[table] + rows}) == {(table, column, test): failures}


def test_all_tests_run_after_failures(spark, marts):
    faulty = marts | {"dim_region": [(None, "C"), (1, "A"), (1, "B")], "fact": [("a", 2, 2, "TX", "x"), ("a", 2, 2, "TX", "x")]}
    assert run(spark, faulty) == {
        ("dim_region", "region_id", "not_null"): 1,
        ("dim_region", "region_id", "unique"): 1,
        ("fact", "region_id", "relationships"): 2,
        ("fact", "unique_id", "unique"): 1,
        ("fact", "duration", "accepted_values"): 1,
    }
