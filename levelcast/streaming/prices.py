"""Daily prices maintained continuously from the trade feed.

Every day stays open, so a trade counts however late it arrives. Each micro-batch adds
its valid trades to a store (``out/trades``, by month of the trade day), sums the days
it touched anew from there, and appends these totals, tagged with its batch id, to a
change log (``out/changes``). The entry of the latest batch per day is the current one.

Sums count each trade_id once, so a resent copy changes nothing, however late it comes.
For the same reason a batch that is repeated after a stop does no harm: nothing is lost
or counted twice, and nothing is overwritten. Invalid trades go to ``out/quarantine``
from a second, stateless query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.functions.text import normalize_name
from levelcast.operators.trades import trade_status, valid_price_sums
from levelcast.session import materialize, new_output_dir
from levelcast.sources.tables import stream_table

RESEND_WINDOW = "92 days"
KEYS = ["komoditas", "provinsi", "tanggal"]


def month_of(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM")


def valid_trades(trades: DataFrame) -> DataFrame:
    return (trades.withColumns({
                "komoditas": normalize_name("komoditas"),
                "provinsi": normalize_name("provinsi"),
                "quantity_kg": F.nanvl("quantity_kg", F.lit(None).cast("double")),
                "amount_idr": F.nanvl("amount_idr", F.lit(None).cast("double")),
            })
            .filter((F.col("komoditas") != "") & (F.col("provinsi") != "")
                    & F.col("tanggal").isNotNull()
                    & (F.col("quantity_kg") > 0) & (F.col("amount_idr") > 0)))


def changed_totals(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """Sums and counts of the ``touched`` days, from all ``stored`` trades.

    The days are picked after summing. Single trades are shuffled by all their
    columns only, so no task holds all trades of a hot day.
    """
    dates = F.broadcast(touched.select("tanggal").distinct())      # one row per calendar day
    sums = valid_price_sums(stored.join(dates, "tanggal", "left_semi"), KEYS)
    return sums.join(touched.select(*KEYS), KEYS, "left_semi").select(*KEYS, "sum_amount", "sum_quantity", "n_trades")


def start_price_stream(spark: SparkSession, base: str, out: str,
                       source: DataFrame | None = None, max_files: int | None = None,
                       available_now: bool = True) -> list:
    """Start the aggregation and quarantine queries; returns both."""
    raw = source if source is not None else stream_table(
        spark, base, "market_trades", max_files=max_files)
    valid = valid_trades(raw).select("trade_id", *KEYS, "quantity_kg", "amount_idr")

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "month": month_of("tanggal")})
        new.write.mode("append").partitionBy("month").parquet(f"{out}/trades")
        stored = batch.sparkSession.read.schema(new.schema).parquet(f"{out}/trades")
        touched = materialize(stored.where(F.col("batch_id") == batch_id).select(*KEYS, "month").distinct())
        # One entry per month, so only these months' trades are read.
        months = [r["month"] for r in touched.select("month").distinct().collect()]
        (changed_totals(stored.where(F.col("month").isin(months)), touched)
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(f"{out}/changes"))

    agg_writer = (valid.writeStream.foreachBatch(write_changes)
                  .option("checkpointLocation", f"{out}/_checkpoint/prices"))
    bad = (raw.withColumn("status", trade_status())
           .filter(F.col("status") != "ok")
           .withColumn("_arrived", F.current_timestamp())
           .withWatermark("_arrived", RESEND_WINDOW)
           .dropDuplicatesWithinWatermark(["trade_id"]))
    bad_writer = (bad.drop("_arrived").writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out}/quarantine")
                  .option("checkpointLocation", f"{out}/_checkpoint/quarantine"))
    if available_now:
        agg_writer = agg_writer.trigger(availableNow=True)
        bad_writer = bad_writer.trigger(availableNow=True)
    return [agg_writer.start(), bad_writer.start()]


def current_prices(spark: SparkSession, out: str) -> DataFrame:
    """The daily price table: the latest change-log entry per day."""
    changes = spark.read.parquet(f"{out}/changes")
    latest = (changes.groupBy(*KEYS)
              .agg(F.max_by(F.struct("sum_amount", "sum_quantity", "n_trades"), "batch_id")
                   .alias("t")))
    return latest.select(*KEYS, (F.col("t.sum_amount") / F.col("t.sum_quantity")).alias("harga"),
                         F.col("t.n_trades").cast("bigint").alias("n_trades"))


def stream_daily_prices(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the price stream over everything that has arrived and return the
    current daily price table."""
    out = out or new_output_dir(spark, "price-stream")
    for q in start_price_stream(spark, base, out):
        q.awaitTermination()
    return current_prices(spark, out)
