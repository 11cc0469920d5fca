"""Continuous scoring of requests as they arrive.

Each micro-batch is scored with the same per-row plan as the batch job (the
bundle is loaded once, when the query starts). Resent copies of a request are
removed by request_id with a watermark on the time of arrival, which bounds the
state; a copy that comes later still is scored again, and readers keep one row per
request. No request is late by its submission time. Scored rows and rejects (with
their reasons) go to one file sink partitioned by status; the file sink's own log with
the checkpoint gives exactly-once output across restarts, and nothing is overwritten.
Rejected requests land in their side partition and never block the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.operators import trees
from levelcast.operators.requests import REASONS, is_valid
from levelcast.plans.requests import DEFAULT_RUN_DATE, scored_frame
from levelcast.session import new_output_dir
from levelcast.sources.bundles import load_bundle
from levelcast.sources.tables import stream_table

# How long after its first delivery a resent copy is still recognised.
RESEND_WINDOW = "2 days"


def start_request_stream(spark: SparkSession, base: str, out: str, bundle_id: str = "v1",
                         run_date: str = DEFAULT_RUN_DATE, source: DataFrame | None = None,
                         max_files: int | None = None, available_now: bool = True):
    """Start the scoring stream; rows go to ``out/requests/status=scored``
    and ``status=rejected``, state to ``out/_checkpoint``."""
    bundle = load_bundle(spark, base, bundle_id)
    requests = source if source is not None else stream_table(
        spark, base, "score_requests", max_files=max_files)
    unique = (requests.withColumn("_arrived", F.current_timestamp())
              .withWatermark("_arrived", RESEND_WINDOW)
              .dropDuplicatesWithinWatermark(["request_id"]))
    scored = scored_frame(unique, bundle, run_date)
    rows = scored.select(
        "request_id",
        F.col("_tanggal").alias("tanggal"), F.col("_komoditas").alias("komoditas"),
        F.col("_provinsi").alias("provinsi"), "prediksi",
        *trees.probability_columns(bundle),
        F.get(F.col(REASONS), 0).alias("reason"), F.col(REASONS).alias("reasons"),
        F.when(is_valid(), F.lit("scored")).otherwise(F.lit("rejected")).alias("status"))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy("status")
              .option("path", f"{out}/requests")
              .option("checkpointLocation", f"{out}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_output(spark: SparkSession, out: str, kind: str = "scored") -> DataFrame:
    """Scored rows (``kind='scored'``) or the rejects with their reasons."""
    rows = spark.read.parquet(f"{out}/requests").filter(F.col("status") == kind)
    # A copy resent after the window is scored again, with the same result.
    others = [c for c in rows.columns if c != "request_id"]
    rows = rows.groupBy("request_id").agg(F.any_value(F.struct(*others)).alias("row")).select("request_id", "row.*")
    if kind == "scored":
        return rows.drop("reason", "reasons", "status")
    return rows.select("request_id", "reason", "reasons")


def score_request_stream(spark: SparkSession, base: str, bundle_id: str = "v1",
                         run_date: str = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    """Run the stream over everything that has arrived and return the
    scored rows it appended."""
    out = out or new_output_dir(spark, "request-stream")
    query = start_request_stream(spark, base, out, bundle_id, run_date)
    query.awaitTermination()
    return read_stream_output(spark, out)
