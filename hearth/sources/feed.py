"""Reading landed tab-separated feed files.

A landed file is a header line followed by one row per line.  Spark's CSV reader splits a
line into text fields, which are bound to the 40 feed columns by position, never by header name.
Each is then checked against its column's type with built-in expressions, as the feed's types are
stricter than the reader's: it knows which text isn't a number, not only that a line has some."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.columns import strip_unicode_space
from hearth.schema import FEED_COLUMNS, INTEGER_COLUMNS, STRING_COLUMNS, TIMESTAMP_COLUMNS, feed_type

# A line as a row of text, by Spark's CSV reader: tabs inside quotes belong to their field, doubled
# quotes stand for one, and a quote that never closes reaches the line's end.
MALFORMED = "_malformed"
LINE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in [*FEED_COLUMNS, MALFORMED]])
LINE_FORMAT = {"sep": "\t", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED}
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SPACED_UTC_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? Z$"
ISO_UTC_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"

EXPECTED_FIELDS = len(FEED_COLUMNS)


class FeedFormatError(ValueError):
    """A strict read met a malformed feed line."""


def split_fields(line: Column) -> Column:
    """The line's fields by feed column, all as text and NULL where empty or missing.

    Where a line has other than 40 fields, `_malformed` holds the line."""
    return F.from_csv(line, F.lit(LINE_SCHEMA.simpleString()), LINE_FORMAT)


def _timestamp(text: Column) -> Column:
    # All three accepted forms mean UTC; the parse names the zone, so the session's
    # time zone does not matter.  Impossible dates give NULL.
    return (
        F.when(text.rlike(DATE_TEXT), F.try_to_timestamp(F.concat(text, F.lit("T00:00:00Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
        .when(text.rlike(SPACED_UTC_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] X")))
        .when(text.rlike(ISO_UTC_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    )


def parse_field(name: str, text: Column) -> Column:
    """A field's text as the value of feed column `name`; NULL when empty or not valid."""
    if name in STRING_COLUMNS:
        return text
    if name in TIMESTAMP_COLUMNS:
        return _timestamp(text)
    if name in INTEGER_COLUMNS:
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(feed_type(name)))
    return F.when(text.rlike(DOUBLE_TEXT), text.try_cast("double"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry a row: not a file's first, which is its header, and not empty.  Adds their `fields`.

    Lines without a number come from readers that leave headers out.  Fields come as a generator's one
    row, as Spark would split a line anew for every filter that it moves below a plain column."""
    rows = lines.where((F.coalesce(F.col("line_number"), F.lit(0)) != 1) & (F.col("line") != ""))
    return rows.select("*", F.explode(F.array(split_fields(F.col("line")))).alias("fields"))


def _typed() -> list[Column]:
    return [parse_field(name, F.col("fields")[name]).alias(name) for name in FEED_COLUMNS]


def read_feed(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_number")) -> DataFrame:
    """Typed feed rows from landed lines: the 40 feed columns, then the `keep` columns.

    Missing trailing fields are NULL and extra fields are ignored; invalid cells are NULL."""
    rows = data_lines(lines)
    return rows.select(*_typed(), *keep)


def _first_bad_column() -> Column:
    """Name of the first non-empty field that is not valid for its column, by position."""
    checks = []
    for name in FEED_COLUMNS:
        if name not in STRING_COLUMNS:
            text = F.col("fields")[name]
            checks.append(F.when(text.isNotNull() & parse_field(name, text).isNull(), F.lit(name)))
    return F.coalesce(*checks)


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Data lines that a strict read refuses, with the reason.

    'field_count' when a line has other than 40 fields; otherwise 'bad_value' and the
    first column whose non-empty text is invalid for its type."""
    rows = data_lines(lines)
    wrong_count = F.col("fields")[MALFORMED].isNotNull()
    bad = _first_bad_column()
    return rows.select(
        "line_id",
        "file_name",
        "line_number",
        F.when(wrong_count, "field_count").when(bad.isNotNull(), "bad_value").alias("reason"),
        F.when(~wrong_count, bad).alias("column_name"),
    ).where(F.col("reason").isNotNull())


def read_feed_strict(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_number")) -> DataFrame:
    """Typed feed rows, failing the whole read if any data line is malformed.

    Validation runs first (one pass that stops at the first offending lines), so
    nothing is returned or written when a line is bad."""
    bad = feed_rejects(lines).select("file_name", "line_number", "reason", "column_name").limit(5).collect()
    if bad:
        where = "; ".join(
            f"{r['file_name']} line {r['line_number']}: {r['reason']}"
            + (f" in {r['column_name']}" if r["column_name"] else "")
            for r in bad
        )
        raise FeedFormatError(f"malformed feed lines: {where}")
    return read_feed(lines, keep)


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: field count of its header, whether it matches the feed layout, and the
    expected name at the first differing position."""
    headers = lines.where(F.col("line_number") == 1)
    fields = F.split(F.col("line"), "\t", -1)
    expected = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    norm = F.transform(
        fields, lambda f: F.lower(strip_unicode_space(F.regexp_replace(strip_unicode_space(f), r'^"|"$', "")))
    )
    # Expected name at each position whose header text differs; the first such one wins.
    mismatches = F.filter(
        F.transform(
            F.sequence(F.lit(1), F.least(F.size(fields), F.lit(EXPECTED_FIELDS))),
            lambda i: F.when(F.element_at(norm, i) != F.element_at(expected, i), F.element_at(expected, i)),
        ),
        lambda x: x.isNotNull(),
    )
    first = F.get(mismatches, 0)
    ok = (F.size(fields) == EXPECTED_FIELDS) & first.isNull()
    return headers.select(
        "file_name",
        F.size(fields).cast("int").alias("fields"),
        ok.alias("header_ok"),
        F.when(~ok, first).alias("first_mismatch"),
    )


#: Reads a text file's lines as they are, each as one field, but for the first, which is the header.
RAW_LINES = {"header": "true", "sep": "\u0001", "quote": "", "escape": "", "mode": "PERMISSIVE"}


def as_landed(lines: DataFrame) -> DataFrame:
    """Lines read from files by RAW_LINES, with the name and modification time of their file.  They have no numbers,
    as a large file is read in parts."""
    return lines.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_number"),
        "line",
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of landed text files (plain or compressed) under `path`, without each file's header."""
    return as_landed(spark.read.schema("line string").options(**RAW_LINES).csv(path))


def read_feed_files(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Typed feed rows from landed tab-separated files (plain or gzip) under `path`.

    Columns bind by position with the fixed 40-column layout; with `strict` the read
    fails when any line is malformed.  Rows carry their `file_name`."""
    lines = landed_lines(spark, path)
    reader = read_feed_strict if strict else read_feed
    return reader(lines, keep=("file_name",))
