"""Date parsing for uploaded text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO date, then nothing, or a 'T' / space and a time (any offset).
LEADING_ISO_DATE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)? ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$")


def parse_leading_date(col: Column | str) -> Column:
    """The calendar date written in the first ten characters (yyyy-mm-dd).

    The written date is kept whatever the offset, so
    '2024-01-01T01:00:00+07:00' gives 2024-01-01 rather than shifting through
    a UTC timestamp. Impossible dates ('2024-02-30'), other layouts and words
    give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 10)
    return F.when(c.rlike(LEADING_ISO_DATE),
                  F.try_to_date(head, "yyyy-MM-dd"))
