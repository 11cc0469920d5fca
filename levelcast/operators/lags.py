"""Calendar-day price lags per series.

A lag is the price of the same series exactly k calendar days earlier; a
missing day gives NULL (``lag()`` over rows would count rows, not days). The
frame ``RANGE BETWEEN k PRECEDING AND k PRECEDING`` over the day number picks
that one day. A series holds at most one row per day, so a window partition is
bounded by the date span however much trade data there is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LAGS = (1, 7, 30)


def with_price_lags(prices: DataFrame, keys: tuple[str, ...] = ("komoditas", "provinsi"),
                    lags: tuple[int, ...] = DEFAULT_LAGS, value: str = "harga",
                    date: str = "tanggal") -> DataFrame:
    base = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date)))
    return prices.withColumns({
        f"{value}_lag_{k}": F.max(value).over(base.rangeBetween(-k, -k)) for k in lags})


def lag_coverage(lagged: DataFrame, keys: tuple[str, ...] = ("komoditas", "provinsi"),
                 lags: tuple[int, ...] = DEFAULT_LAGS) -> DataFrame:
    """Per series: days, days with every lag, first and last day."""
    complete = F.lit(True)
    for k in lags:
        complete = complete & F.col(f"harga_lag_{k}").isNotNull()
    return lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.count(F.when(complete, F.lit(1))).cast("bigint").alias("with_all_lags"),
        F.min("tanggal").alias("first_day"),
        F.max("tanggal").alias("last_day"))
