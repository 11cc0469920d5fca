"""Economic indicators: revisions, daily carry-forward, attachment to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelcast import schema
from levelcast.functions.numbers import nan_to_null
from levelcast.functions.text import normalize_name

# Days covered by the daily indicator table.
SPAN_START = "2021-01-01"
SPAN_END = "2024-12-31"


def latest_readings(ticks: DataFrame) -> DataFrame:
    """The latest revision per (indicator, observed_at).

    The value is that of the row with the latest published_at, ties to the
    larger tick_id; NaN counts as NULL. ``revisions`` counts distinct
    tick_ids. Exact resends share a tick_id and are merged first.
    """
    distinct = (ticks.select("tick_id", "indicator", "observed_at", "value", "published_at")
                .distinct()
                .withColumns({"indicator": normalize_name("indicator"),
                              "value": nan_to_null("value")}))
    return (distinct.groupBy("indicator", "observed_at")
            .agg(F.max_by("value", F.struct("published_at", "tick_id")).alias("value"),
                 F.count(F.lit(1)).cast("bigint").alias("revisions")))


def daily_indicators(readings: DataFrame, spark: SparkSession,
                     start: str = SPAN_START, end: str = SPAN_END,
                     indicators: list[str] | None = None) -> DataFrame:
    """One row per day in [start, end]; each indicator column holds the value
    of its latest non-NULL observation made before the end of that day.

    Observations collapse to the last one per (indicator, day); a day spine
    per indicator (built by exploding a date sequence, no cross join) is
    outer-joined to them and carried forward with ``last(ignorenulls)`` over a
    window per indicator, whose size is bounded by the number of days; the
    long table is then pivoted to one column per indicator.
    """
    names = indicators or schema.INDICATORS
    per_day = (readings.filter(F.col("value").isNotNull()
                               & F.col("indicator").isin(names))
               .withColumn("tanggal", F.to_date("observed_at"))
               .filter(F.col("tanggal") <= F.lit(end).cast("date"))
               .groupBy("indicator", "tanggal")
               .agg(F.max_by("value", "observed_at").alias("value")))
    spine = (spark.createDataFrame([(n,) for n in names], "indicator string")
             .select("indicator", F.explode(F.sequence(F.lit(start).cast("date"),
                                                       F.lit(end).cast("date"))).alias("tanggal")))
    w = (Window.partitionBy("indicator").orderBy("tanggal")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (spine.join(per_day, ["indicator", "tanggal"], "full_outer")
               .withColumn("value", F.last("value", ignorenulls=True).over(w))
               .filter(F.col("tanggal").between(F.lit(start).cast("date"),
                                                F.lit(end).cast("date"))))
    return (carried.groupBy("tanggal").pivot("indicator", names)
            .agg(F.first("value")).select("tanggal", *[F.col(n) for n in names]))


def attach_indicators(lagged: DataFrame, daily: DataFrame) -> DataFrame:
    """Indicator values known on each price day (NULL outside the span).

    The daily table has one row per day of a fixed span, so its size is
    bounded by the span, not by the data; it is broadcast.
    """
    return lagged.join(F.broadcast(daily), "tanggal", "left")
