"""Calendar parts of a date, as the model sees them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """month 1-12, ISO-8601 week 1-53, day of month, weekday with Monday 0.

    ``weekofyear`` is the ISO week; ``weekday`` counts Monday as 0 (unlike
    ``dayofweek``, which starts at Sunday = 1).
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return {
        "month": F.month(d).cast("int"),
        "week": F.weekofyear(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "day_of_week": F.weekday(d).cast("int"),
    }
