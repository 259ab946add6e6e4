"""Column expressions shared by the table operators."""

from hearth.functions.columns import (
    percent,
    place_name,
    state_code,
    strip_unicode_space,
    surrogate_key,
    to_decimal,
    utc_wall_clock,
)

__all__ = [
    "percent",
    "place_name",
    "state_code",
    "strip_unicode_space",
    "surrogate_key",
    "to_decimal",
    "utc_wall_clock",
]
