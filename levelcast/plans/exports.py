"""Jobs that write CSV for people: scored requests, templates, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from levelcast.plans import requests as req
from levelcast.session import new_output_dir
from levelcast.sources.csv import read_csv, write_csv


def export_scored_csv_job(spark: SparkSession, base: str, out: str, bundle_id: str = "v1",
                          run_date: str = req.DEFAULT_RUN_DATE) -> DataFrame:
    """Write scored requests as CSV into ``out`` and return them read back."""
    scored = req.score_requests(spark, base, bundle_id, run_date)
    write_csv(scored, out)
    return read_csv(spark, out, scored.schema)


def export_scored_csv(spark: SparkSession, base: str, bundle_id: str = "v1",
                      run_date: str = req.DEFAULT_RUN_DATE) -> DataFrame:
    """Scored requests after a CSV round trip through the work folder."""
    return export_scored_csv_job(spark, base, new_output_dir(spark, "scored-csv"),
                                 bundle_id, run_date)


def write_request_template_job(spark: SparkSession, base: str, out: str, bundle_id: str = "v1",
                               n: int = 20, run_date: str = req.DEFAULT_RUN_DATE) -> str:
    """Write the n-row request template as one UTF-8 CSV with a header."""
    return write_csv(req.request_template(spark, base, bundle_id, n, run_date).coalesce(1), out)


def prepare_request_features_job(spark: SparkSession, base: str, out: str,
                                 bundle_id: str = "v1",
                                 run_date: str = req.DEFAULT_RUN_DATE) -> str:
    """Write the prepared feature matrix as CSV, columns in feature order."""
    return write_csv(req.prepare_request_features(spark, base, bundle_id, run_date), out)
