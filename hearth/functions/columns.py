"""Scalar column expressions.  All are built-in Spark expressions, so they stay in
whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.schema import DECIMAL

# Text written for a NULL part of a surrogate key, so NULL and '' hash differently;
# it is the marker of the common surrogate-key macro, kept so ids match those it makes.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces and the like).

    Spark's `trim` strips only the ASCII space, so this uses a Unicode-aware pattern."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def place_name(name: Column) -> Column:
    """The place part of a packed region name: the text before the first comma, untrimmed.

    A name without a comma is returned whole; NULL stays NULL."""
    return F.substring_index(name, ",", 1)


def state_code(name: Column) -> Column:
    """The state code packed into a region name.

    Takes the second comma-separated piece, cuts it to three characters and strips
    surrounding white space: 'A, MO-KS metro area' gives 'MO', 'A,' gives '' and a
    name without a comma gives NULL."""
    piece = F.get(F.split(name, ","), 1)
    return strip_unicode_space(F.substring(piece, 1, 3))


def to_decimal(c: Column) -> Column:
    """Double to decimal(38,9), rounding half away from zero; NaN and infinities become NULL."""
    return c.try_cast(DECIMAL)


def percent(share: Column) -> Column:
    """A share between 0 and 1 as a percentage, keeping nine decimal places.

    Spark would widen decimal(38,9) * 100 past 38 digits and drop scale, so the
    operands are narrowed first."""
    return (share.try_cast("decimal(28,9)") * F.lit(100).cast("decimal(3,0)")).cast(DECIMAL)


def utc_wall_clock(ts: Column) -> Column:
    """An instant as its UTC wall-clock time without zone (the session runs in UTC)."""
    return ts.cast("timestamp_ntz")


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts written as a marker.

    Timestamps without zone are written 'YYYY-MM-DD HH:MM:SS'."""
    parts = [F.coalesce(c.cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
