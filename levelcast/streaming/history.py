"""A daily report of predicted price levels, kept up to date from trades and indicators.

Both feeds form one stream, in whatever order rows arrive. Every micro-batch

1. adds its valid trades, by month of the trade day, and its readings to the store ``out/arrived``;
2. finds the days it changes: those of its trades, the days that have these as a
   price 1, 7 or 30 days earlier, and days on which an indicator now differs;
3. scores these days anew from the store, and adds them to ``out/report``.

A day's latest entry counts. Trades and readings are told apart by their ids when they
are read, so a resent copy changes nothing, however late it comes. For the same reason
a batch that is repeated after a stop does no harm: nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levelcast.operators import indicators as ind
from levelcast.operators import trees
from levelcast.operators.lags import DEFAULT_LAGS, with_price_lags
from levelcast.operators.trades import valid_price_sums
from levelcast.plans.history import PRICE_KEYS, score_history_frame
from levelcast.session import materialize, new_output_dir
from levelcast.sources.bundles import Bundle, load_bundle
from levelcast.sources.tables import stream_table
from levelcast.streaming.prices import month_of, valid_trades

TRADES = ["trade_id", *PRICE_KEYS, "quantity_kg", "amount_idr"]
READINGS = ["tick_id", "indicator", "observed_at", "value", "published_at"]


def changed_indicator_days(readings: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The daily indicators, and the days on which batch ``batch_id`` changed one."""
    spark = readings.sparkSession
    now, before = (ind.daily_indicators(ind.latest_readings(r), spark)
                   for r in (readings, readings.where(F.col("batch_id") < batch_id)))
    now = materialize(now)
    return now, now.exceptAll(before).select("tanggal")


def refresh_report(spark: SparkSession, out: str, bundle: Bundle, batch_id: int, kind: StructType) -> None:
    """Score every day that batch ``batch_id`` changed, and add it to the report."""
    rows = spark.read.schema(kind).parquet(f"{out}/arrived")
    stored = {name: rows.where(F.col("feed") == name).select(f"{name}.*", "batch_id", "month")
              for name in ("trade", "reading")}
    daily, days = changed_indicator_days(stored["reading"], batch_id)
    days = materialize(days)
    touched = materialize(stored["trade"].where(F.col("batch_id") == batch_id).select(
        "komoditas", "provinsi", F.explode(F.array(*(F.date_add("tanggal", n) for n in (0, *DEFAULT_LAGS)))).alias(
            "tanggal")).distinct())
    needed = days.union(touched.select("tanggal")).select(F.explode(F.array(*(
        month_of(F.date_sub("tanggal", n)) for n in (0, *DEFAULT_LAGS)))).alias("month")).distinct()
    # One entry per month, so only these months' trades are read.
    months = [r["month"] for r in needed.collect()]
    sums = valid_price_sums(stored["trade"].where(F.col("month").isin(months)), PRICE_KEYS)
    lagged = materialize(with_price_lags(sums.select(*PRICE_KEYS, (F.col("sum_amount") / F.col("sum_quantity")).alias(
        "harga"))))
    changed = lagged.join(touched, PRICE_KEYS, "left_semi").union(lagged.join(days, "tanggal", "left_semi").select(
        lagged.columns)).distinct()
    scored = score_history_frame(ind.attach_indicators(changed, daily), bundle)
    scored.select(*PRICE_KEYS, "prediksi", *trees.probability_columns(bundle), F.lit(batch_id).cast("long").alias(
        "batch_id")).write.mode("append").parquet(f"{out}/report")


def start_history_stream(spark: SparkSession, base: str, out: str, bundle_id: str = "v1",
                         trades: DataFrame | None = None, ticks: DataFrame | None = None,
                         max_files: int | None = None, available_now: bool = True):
    """Start the stream over both feeds; its stores, report and checkpoint lie below ``out``."""
    bundle = load_bundle(spark, base, bundle_id)
    trades = trades if trades is not None else stream_table(spark, base, "market_trades", max_files=max_files)
    ticks = ticks if ticks is not None else stream_table(spark, base, "indicator_ticks", max_files=max_files)
    feed = valid_trades(trades).select(F.struct(*TRADES).alias("trade")).unionByName(
        ticks.select(F.struct(*READINGS).alias("reading")), allowMissingColumns=True)

    def add(batch: DataFrame, batch_id: int) -> None:
        # One write for both feeds, so the batch is computed once and never held in memory.
        new = batch.select("*", F.lit(batch_id).cast("long").alias("batch_id"),
                           F.when(F.col("trade").isNotNull(), "trade").otherwise("reading").alias("feed"),
                           month_of("trade.tanggal").alias("month"))
        new.write.mode("append").partitionBy("feed", "month").parquet(f"{out}/arrived")
        refresh_report(batch.sparkSession, out, bundle, batch_id, new.schema)

    writer = feed.writeStream.foreachBatch(add).option("checkpointLocation", f"{out}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_report(spark: SparkSession, out: str) -> DataFrame:
    """The latest prediction for every price day."""
    report = spark.read.parquet(f"{out}/report")
    values = [c for c in report.columns if c not in (*PRICE_KEYS, "batch_id")]
    return report.groupBy(*PRICE_KEYS).agg(F.max_by(F.struct(*values), "batch_id").alias("r")).select(
        *PRICE_KEYS, "r.*")


def score_history_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the stream over everything that has arrived and return the current report."""
    out = out or new_output_dir(spark, "history-stream")
    start_history_stream(spark, base, out).awaitTermination()
    return current_report(spark, out)
