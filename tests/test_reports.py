"""Reports on served predictions, forecasts, and uploads scored by a caller's model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from levelcast.plans import history, oracles, reports, requests, uploads
from levelcast.sources.bundles import load_bundle
from tests.conftest import assert_rows_match, duck

CASES = [
    (reports.level_drift_report, oracles.level_drift_sql(), ["komoditas", "month", "level"]),
    (reports.follow_up_predictions, oracles.followed_up_predictions_sql(), ["request_id"]),
    (uploads.score_uploads_custom_model, oracles.early_warnings_sql(), ["upload_id", "line_no"]),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, request, folder, query, sql, key):
    base = request.getfixturevalue(folder)
    assert_rows_match(query(spark, base), duck(base), sql, key)


def test_follow_up_job_reports_accuracy(spark, small, tmp_path):
    paths = reports.follow_up_predictions_job(spark, small, str(tmp_path / "out"))
    rows = [r for r in spark.read.parquet(paths["matched"]).collect() if r["price_level"]]
    for report in spark.read.parquet(paths["accuracy"]).collect():
        right = [r["correct"] for r in rows if r["mode"] == report["mode"]]
        assert report["requests"] == len(right)
        assert report["accuracy"] == (pytest.approx(np.mean(right)) if right else None)


@pytest.mark.parametrize("day", ["2025-01-01", "2023-06-15"])
def test_forecast_equals_an_advanced_request(spark, small, day):
    """A forecast is what a caller gets who enters the recent prices and indicators."""
    got = sorted(map(tuple, reports.forecast_price_levels(spark, small, day=day).collect()))
    date = dt.date.fromisoformat(day)
    prices = {(r["komoditas"], r["provinsi"], r["tanggal"]): r["harga"]
              for r in history.build_daily_prices(spark, small).collect()}
    known = history.daily_indicators(spark, small).where(f"tanggal = date'{day}' - 1").first().asDict()
    known.pop("tanggal")
    asked = [{"request_id": i, "mode": "advanced", "komoditas": k, "provinsi": p, "tanggal": date, **known,
              **{f"harga_lag_{n}": prices.get((k, p, date - dt.timedelta(days=n))) for n in (1, 7, 30)}}
             for i, (k, p) in enumerate(sorted({key[:2] for key in prices if key[2] < date}))]
    schema = "request_id long, mode string, komoditas string, provinsi string, tanggal date, " + ", ".join(
        f"{c} double" for c in [*known, "harga_lag_1", "harga_lag_7", "harga_lag_30"])
    bundle = load_bundle(spark, small, "v1")
    scored = requests.scored_output(requests.scored_frame(
        spark.createDataFrame(asked, schema), bundle, day), bundle)
    columns = ["komoditas", "provinsi", "tanggal", "prediksi", "proba_Rendah", "proba_Sedang", "proba_Tinggi"]
    assert got == sorted(map(tuple, scored.select(columns).collect())) and got


class TwoClassModel:
    """A made-up model that knows two levels only, for the test."""

    classes_ = [0, 2]

    def predict_proba(self, x):
        return np.tile([0.9, 0.1], (len(x), 1))

    def predict(self, x):
        return np.full(len(x), 2)


def test_upload_job_takes_a_model_with_fewer_classes(spark, small, tmp_path):
    paths = uploads.score_uploads_job(spark, small, str(tmp_path / "out"), model=TwoClassModel())
    some = spark.read.text(paths["files"]).where("value like '%prediksi%'").first()["value"]
    assert some.endswith("prediksi,proba_Rendah,proba_Tinggi")
    failed = {tuple(r) for r in spark.read.parquet(paths["failed"]).collect()}
    assert failed == {tuple(r) for r in uploads.reject_bad_uploads(spark, small).collect()}
