"""Exact duplicates against the same grouping in SQL."""

import os

import pytest
from pyspark.sql import functions as F

from hearth.llm import exact_dedup


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_equals_sql(spark, tables, in_sql, size):
    folder = os.path.join(tables, size)
    found = exact_dedup.exact_duplicate_documents(spark, folder)
    assert sorted(map(tuple, found.collect())) == in_sql(folder, exact_dedup.EXACT_DUPLICATES_SQL)


def test_odd_rows(documents):
    long = "word " * 50_000
    rows = [(1, None), (2, ""), (3, "Ab É"), (4, "aB É"), (5, "ab é"), (6, long), (7, long + "x"), (8, long.upper()), (9, "ab É ")]
    docs = documents(rows).withColumns({"hash": F.lit(1), "length": F.lit("x"), "keep_id": F.lit(0)})
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True), 6: (8, 2, False), 7: (7, 1, True), 8: (8, 2, True), 9: (9, 1, True)}
    assert exact_dedup.exact_duplicates(documents([])).collect() == []
    repeated = exact_dedup.exact_duplicates(documents([(1, "a"), (1, "a"), (2, "A")])).collect()
    assert sorted(tuple(r)[:4] for r in repeated) == [(1, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True)]


def test_each_row_is_judged_by_its_own_text(documents):
    rows = [(1, "same"), (1, "other"), (2, "SAME"), (3, "osame"), (None, "same"), (None, "alone")]
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(documents(rows)).collect()]
    assert sorted(found, key=str) == sorted([(1, 2, 3, False), (1, 1, 1, True), (2, 2, 3, True), (3, 3, 1, True), (None, 2, 3, False), (None, None, 1, True)], key=str)
