"""Lenient number parsing for uploaded text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from levelcast.functions.text import strip_outer

# Plain decimal spellings: optional sign, digits with an optional fraction (or
# a fraction alone), optional exponent. Dots are decimal points, so "15.000"
# is 15. Hex floats and Java suffixes ("12d", "1f") are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity spellings, any case, optionally signed.
INFINITY_PATTERN = r"^(?i)[+-]?(inf|infinity)$"


def parse_decimal(col: Column | str) -> Column:
    """Finite double for a decimal spelling, else NULL (never an error)."""
    text = strip_outer(F.col(col) if isinstance(col, str) else col)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def is_infinity(col: Column | str) -> Column:
    """True when the trimmed text spells an infinity or a number too large for a double."""
    text = strip_outer(F.col(col) if isinstance(col, str) else col)
    too_large = text.rlike(DECIMAL_PATTERN) & (F.abs(text.try_cast("double")) == float("inf"))
    return F.coalesce(text.rlike(INFINITY_PATTERN) | too_large, F.lit(False))


def nan_to_null(col: Column | str) -> Column:
    """Spark orders NaN above every number; treat it as missing instead."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))
