"""Reports on served predictions: how right they were, how they drift, what comes next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast import schema
from levelcast.operators import indicators as ind
from levelcast.operators import trees
from levelcast.operators.requests import is_valid
from levelcast.plans import history
from levelcast.plans.requests import DEFAULT_RUN_DATE, read_requests, scored_frame
from levelcast.sources.bundles import load_bundle
from levelcast.sources.tables import read_table

LAG_DAYS = {"harga_lag_1": 1, "harga_lag_7": 7, "harga_lag_30": 30}


def level_drift_report(spark: SparkSession, base: str, bundle_id: str = "v1",
                       cutoff: str = history.DEFAULT_CUTOFF) -> DataFrame:
    """Shares of predicted and realised levels per commodity and month after the cutoff.

    Every price day counts once. Each month has a row for every level.
    """
    bundle = load_bundle(spark, base, bundle_id)
    after = history.labelled_features(spark, base, cutoff).filter(
        (F.col("tanggal") > F.lit(cutoff).cast("date")) & F.col("price_level").isNotNull())
    share = lambda column, level: F.avg((F.col(column) == level).cast("double"))
    months = (history.score_history_frame(after, bundle)
              .groupBy("komoditas", F.trunc("tanggal", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("price_days"), F.array(*[
                  F.struct(F.lit(level).alias("level"),
                           share("prediksi", level).alias("predicted_share"),
                           share("price_level", level).alias("realised_share"))
                  for level in schema.LEVELS]).alias("levels")))
    return months.select("komoditas", "month", "price_days", F.inline("levels")).select(
        "komoditas", "month", "level", "price_days", "predicted_share", "realised_share")


def follow_up_predictions(spark: SparkSession, base: str, bundle_id: str = "v1",
                          run_date: str = DEFAULT_RUN_DATE,
                          cutoff: str = history.DEFAULT_CUTOFF) -> DataFrame:
    """Every valid request's prediction beside the level its day really had.

    ``price_level`` and ``correct`` are NULL while the day has no labelled price.
    """
    bundle = load_bundle(spark, base, bundle_id)
    served = scored_frame(read_requests(spark, base), bundle, run_date).filter(is_valid()).select(
        "request_id", "mode", F.col("_komoditas").alias("komoditas"),
        F.col("_provinsi").alias("provinsi"), F.col("_tanggal").alias("tanggal"), "prediksi")
    real = history.label_price_levels(spark, base, cutoff).select(*history.PRICE_KEYS, "price_level")
    return served.join(real, history.PRICE_KEYS, "left").select(
        "request_id", "mode", *history.PRICE_KEYS, "prediksi", "price_level",
        (F.col("prediksi") == F.col("price_level")).alias("correct"))


def follow_up_predictions_job(spark: SparkSession, base: str, out: str, **options) -> dict:
    """Write the matched predictions, and per mode how many have a real level
    and which share of those is correct."""
    follow_up_predictions(spark, base, **options).write.mode("errorifexists").parquet(f"{out}/matched")
    spark.read.parquet(f"{out}/matched").groupBy("mode").agg(
        F.count("price_level").alias("requests"),
        F.avg(F.col("correct").cast("double")).alias("accuracy")).write.mode(
        "errorifexists").parquet(f"{out}/accuracy")
    return {"matched": f"{out}/matched", "accuracy": f"{out}/accuracy"}


def forecast_price_levels(spark: SparkSession, base: str, bundle_id: str = "v1",
                          day: str = "2025-01-01") -> DataFrame:
    """The level to expect on ``day`` for every series the bundle knows.

    Uses the series' own prices 1, 7 and 30 days before and the indicators known
    the day before; inputs without a value take their training mean.
    """
    bundle = load_bundle(spark, base, bundle_id)
    date = dt.date.fromisoformat(day)
    before = lambda days: F.lit(date - dt.timedelta(days=days))
    series = (history.build_daily_prices(spark, base).filter(F.col("tanggal") < F.lit(date))
              .groupBy("komoditas", "provinsi")
              .agg(*[F.max(F.when(F.col("tanggal") == before(n), F.col("harga"))).alias(lag)
                     for lag, n in LAG_DAYS.items()])
              .withColumn("tanggal", F.lit(date)))
    eve = str(date - dt.timedelta(days=1))
    known = ind.daily_indicators(history.latest_indicator_readings(spark, base), spark,
                                 start=eve, end=eve).withColumn("tanggal", F.lit(date))
    inputs = ind.attach_indicators(series, known)
    inputs = inputs.withColumns({f: F.coalesce(F.col(f), F.lit(mean))
                                 for f, mean in bundle.means().items() if f in inputs.columns})
    return history.score_history_frame(inputs, bundle).select(
        *history.PRICE_KEYS, "prediksi", *trees.probability_columns(bundle))
