"""Name normalisation for commodity and province text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as Python's str.strip() sees it: Unicode white space
# (tabs, newlines, no-break and ideographic spaces, line separators) plus the
# information separators U+001C to U+001F. Inner spaces are kept.
OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_outer(col: Column | str) -> Column:
    """Remove outer white space; ``trim`` would keep tabs and newlines."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, OUTER_SPACE, "")


def normalize_name(col: Column | str) -> Column:
    """Strip outer white space and lower-case; NULL stays NULL."""
    return F.lower(strip_outer(col))
