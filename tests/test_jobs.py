"""Jobs that write outputs: rejects, strict mode, CSV files, reruns."""

from __future__ import annotations

import csv
import glob
import io
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from levelcast.plans import exports, history, requests, uploads
from levelcast.sources.csv import read_csv


def test_strict_mode_fails_on_unknown_names(spark, small, tmp_path):
    with pytest.raises(requests.UnknownCategoryError, match="valid values include"):
        requests.score_requests_job(spark, small, str(tmp_path / "out"), strict=True)
    assert not os.path.exists(tmp_path / "out")


def test_rejected_requests_carry_reasons(spark, small, tmp_path):
    paths = requests.score_requests_job(spark, small, str(tmp_path / "out"))
    scored, rejected = requests.read_scored(spark, paths)
    summary = {r["reason"]: r["requests"] for r in requests.reject_summary(spark, small).collect()}
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    assert scored.count() + rejected.count() == requests.read_requests(spark, small).count()
    assert rejected.filter(F.col("reason") == "negative_price").count() <= summary.get(
        "negative_price", 0)


def test_upload_job_writes_each_accepted_file(spark, small, tmp_path):
    out = str(tmp_path / "up")
    paths = uploads.score_uploads_job(spark, small, out)
    counts = {r["upload_id"]: r["rows"] for r in spark.read.parquet(paths["counts"]).collect()}
    failed_rows = spark.read.parquet(paths["failed"])
    failed = {r["upload_id"] for r in failed_rows.collect()}
    assert not (set(counts) & failed)
    assert failed_rows.exceptAll(uploads.reject_bad_uploads(spark, small)).count() == 0
    assert uploads.reject_bad_uploads(spark, small).exceptAll(failed_rows).count() == 0
    scored = uploads.score_uploads(spark, small).groupBy("upload_id").count().collect()
    assert {r["upload_id"]: r["count"] for r in scored} == counts
    for upload_id, n in counts.items():
        parts = sorted(glob.glob(f"{paths['files']}/upload_id={upload_id}/part-*"))
        text = "".join(open(p, encoding="utf-8").read() for p in parts)
        rows = list(csv.reader(io.StringIO(text)))
        header = rows[0]
        assert header[-4:] == ["prediksi", "proba_Rendah", "proba_Sedang", "proba_Tinggi"]
        assert header.count("prediksi") == 1
        assert len(rows) - 1 == n
        assert all(len(r) == len(header) for r in rows[1:])


def test_template_and_feature_csv(spark, small, tmp_path):
    path = exports.write_request_template_job(spark, small, str(tmp_path / "tpl"), n=8)
    template = requests.request_template(spark, small, n=8)
    back = read_csv(spark, path, template.schema)
    assert back.count() == 8 and back.distinct().count() == 1
    assert back.exceptAll(template).count() == 0
    fpath = exports.prepare_request_features_job(spark, small, str(tmp_path / "feat"))
    feats = requests.prepare_request_features(spark, small)
    assert read_csv(spark, fpath, feats.schema).exceptAll(feats).count() == 0


def test_merge_rerun_gives_same_table(spark, small, tmp_path):
    store = str(tmp_path / "store")
    raw = history.read_trades(spark, small)
    history.merge_late_trades_job(spark, raw, store, None, "2024-07-01")
    first = history.merge_late_trades_job(spark, raw, store, "2024-07-01", "2025-06-01")
    # A rerun of a finished run finds it in the log and changes nothing.
    assert history.merge_late_trades_job(spark, raw, store, "2024-07-01", "2025-06-01") == first
    assert len(history.runs_log(spark, store)) == 2
    # A rerun after a stop (no log entry yet) starts a fresh attempt from
    # the same inputs and gives the same table.
    other = str(tmp_path / "other")
    history.merge_late_trades_job(spark, raw, other, None, "2024-07-01")
    again = history.merge_late_trades_job(spark, raw, other, "2024-07-01", "2025-06-01")
    a = sorted(map(tuple, history.read_store(spark, store, first).collect()))
    b = sorted(map(tuple, history.read_store(spark, other, again).collect()))
    assert a == b
    assert history.build_daily_prices(spark, small).count() == len(a)


def test_merge_writes_only_affected_days(spark, tmp_path):
    # Made-up trades: the second run brings a late trade for the first day.
    def trade(i, day, amount, arrived):
        return (i, 1, "Beras", "Bali", date.fromisoformat(day), 1.0, amount, datetime.fromisoformat(arrived))

    raw = spark.createDataFrame(
        [trade(1, "2024-01-01", 10.0, "2024-01-02"), trade(2, "2024-01-02", 20.0, "2024-01-03"),
         trade(3, "2024-01-01", 30.0, "2024-02-02"), trade(4, "2024-02-01", 50.0, "2024-02-02")],
        "trade_id long, market_id int, komoditas string, provinsi string, tanggal date, "
        "quantity_kg double, amount_idr double, ingested_at timestamp_ntz")
    store = str(tmp_path / "store")
    first = history.merge_late_trades_job(spark, raw, store, None, "2024-02-01")
    second = history.merge_late_trades_job(spark, raw, store, "2024-02-01", "2024-03-01")
    # A run without new trades writes no day, and one that rewrites all leaves old folders out.
    third = history.merge_late_trades_job(spark, raw, store, "2024-03-01", "2024-04-01")
    fourth = history.merge_late_trades_job(spark, raw, store, "2024-04-01", "2024-05-01", rewrite_all=True)

    def folders(manifest):
        return {str(r["tanggal"]): r["folder"] for r in spark.read.parquet(manifest).collect()}

    assert folders(second)["2024-01-02"] == folders(first)["2024-01-02"]
    assert folders(second)["2024-01-01"] == folders(second)["2024-02-01"] != folders(first)["2024-01-01"]
    assert folders(third) == folders(second)
    assert len(set(folders(fourth).values())) == 1
    written = spark.read.parquet(f"{store}/days").groupBy("folder").count()
    assert sorted(r["count"] for r in written.collect()) == [2, 2, 3]

    def prices(manifest):
        return {str(r["tanggal"]): (r["harga"], r["n_trades"])
                for r in history.read_store(spark, store, manifest).collect()}

    assert prices(first) == {"2024-01-01": (10.0, 1), "2024-01-02": (20.0, 1)}
    assert prices(second) == prices(third) == prices(fourth) == {
        "2024-01-01": (20.0, 2), "2024-01-02": (20.0, 1), "2024-02-01": (50.0, 1)}


def test_edit_job_writes_edited_table(spark, small, tmp_path):
    paths = requests.edit_and_score_requests_job(spark, small, str(tmp_path / "e"))
    edited = spark.read.parquet(paths["edited"])
    assert edited.count() == requests.apply_request_edits(spark, small).count()
    scored = spark.read.parquet(paths["scored"])
    assert scored.exceptAll(requests.edit_and_score_requests(spark, small)).count() == 0


def test_label_job_stores_cuts_with_cutoff(spark, small, tmp_path):
    paths = history.label_price_levels_job(spark, small, str(tmp_path / "l"))
    cuts = spark.read.parquet(paths["cuts"])
    assert set(cuts.columns) >= {"komoditas", "q1", "q2", "n", "cutoff"}
    assert cuts.filter(F.col("q1") > F.col("q2")).count() == 0


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    import datetime
    # Made-up rows with commas, quotes, a line break, outer spaces, an empty
    # string, a NULL and doubles that need all their digits.
    rows = [(1, datetime.date(2024, 3, 15), "a, b", ' "quoted" ', 0.1 + 0.2),
            (2, None, "line\nbreak", "", 1e-300),
            (3, datetime.date(2021, 1, 3), None, "  spaced  ", 0.506480391055654)]
    df = spark.createDataFrame(rows, "id bigint, d date, s string, t string, x double")
    path = str(tmp_path / "csv")
    from levelcast.sources.csv import write_csv
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
