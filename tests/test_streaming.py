"""Streams equal their batch jobs, across micro-batches and restarts."""

from __future__ import annotations

import os
import re
import shutil
from datetime import date

from pyspark.sql import Window
from pyspark.sql import functions as F

from levelcast.plans import history, requests
from levelcast.streaming import history as history_stream
from levelcast.streaming import prices as price_stream
from levelcast.streaming import requests as request_stream


def _copy_bundle(base: str, target: str) -> None:
    for name in os.listdir(base):
        if name.startswith("bundle_"):
            src = os.path.join(base, name)
            if os.path.isdir(src):
                shutil.copytree(src, os.path.join(target, name))
            else:
                shutil.copy(src, os.path.join(target, name))


def _split_by_time(spark, src: str, column: str, target: str, parts: int) -> None:
    """Write the table as ``parts`` flat files in arrival order, so a stream
    reads it over several micro-batches, then one more file that resends
    copies of the first file's rows."""
    df = spark.read.parquet(src)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    os.makedirs(target, exist_ok=True)
    scratch = target + "_parts"
    for i in range(1, parts + 2):
        chunk = ranked.filter(F.col("_part") == (i if i <= parts else 1)).drop("_part")
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/{i:03d}")
        (part,) = [n for n in os.listdir(f"{scratch}/{i:03d}") if n.endswith(".parquet")]
        shutil.copy(f"{scratch}/{i:03d}/{part}", f"{target}/{i:03d}.parquet")


def test_request_stream_equals_batch_over_batches_and_restart(spark, small, tmp_path):
    feed = str(tmp_path / "feed")
    tables = str(tmp_path / "tables")
    os.makedirs(tables)
    _copy_bundle(small, tables)
    # The last file resends copies of the first, so copies of one request
    # arrive in different micro-batches.
    _split_by_time(spark, f"{small}/score_requests.parquet", "submitted_at", feed, 4)
    out = str(tmp_path / "out")
    files = sorted(os.listdir(feed))
    staging = str(tmp_path / "staging")
    os.makedirs(staging)
    for name in files[:2]:
        shutil.copy(os.path.join(feed, name), os.path.join(staging, name))
    src = lambda: request_stream.stream_table(spark, tables, "score_requests",
                                              max_files=1, path=staging)
    request_stream.start_request_stream(spark, tables, out, source=src()).awaitTermination()
    for name in files[2:]:
        shutil.copy(os.path.join(feed, name), os.path.join(staging, name))
    # Restart from the same checkpoint with the rest of the feed.
    request_stream.start_request_stream(spark, tables, out, source=src()).awaitTermination()
    got = request_stream.read_stream_output(spark, out)
    expected = requests.score_requests(spark, small)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert got.select("request_id").distinct().count() == got.count()
    rejected = request_stream.read_stream_output(spark, out, "rejected")
    counts = requests.count_scored_rows(spark, small).first()
    assert rejected.count() == counts["rejected"]
    assert rejected.select("request_id").distinct().count() == counts["rejected"]
    assert rejected.filter(F.col("reason").isNull()).count() == 0


def test_price_stream_equals_batch(spark, small, tmp_path):
    feed = str(tmp_path / "trades")
    _split_by_time(spark, f"{small}/market_trades.parquet", "ingested_at", feed, 3)
    out = str(tmp_path / "out")
    source = spark.readStream.schema(spark.read.parquet(feed).schema) \
        .option("maxFilesPerTrigger", 1).parquet(feed)
    for q in price_stream.start_price_stream(spark, small, out, source=source):
        q.awaitTermination()
    got = price_stream.current_prices(spark, out)
    expected = history.build_daily_prices(spark, small)
    keys = ["komoditas", "provinsi", "tanggal"]
    joined = got.alias("g").join(expected.alias("e"), keys, "full_outer")
    assert joined.filter(F.col("g.harga").isNull() | F.col("e.harga").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("g.harga") - F.col("e.harga")) > 1e-9).count() == 0
    assert joined.filter(F.col("g.n_trades") != F.col("e.n_trades")).count() == 0
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.select("trade_id").distinct().count() == quarantined.count()
    batch = history.validate_trades(spark, small).filter(F.col("status") != "ok")
    assert quarantined.select("trade_id", "status").exceptAll(batch).count() == 0
    assert batch.exceptAll(quarantined.select("trade_id", "status")).count() == 0


def test_history_stream_equals_batch_in_any_order(spark, small, tmp_path):
    feeds = {"market_trades": "ingested_at", "indicator_ticks": "published_at"}
    for name, column in feeds.items():
        _split_by_time(spark, f"{small}/{name}.parquet", column, str(tmp_path / f"all_{name}"), 3)
        os.makedirs(tmp_path / name)
    out = str(tmp_path / "out")
    # The newest rows come first, and copies of the oldest ones last; the stream restarts in between.
    for files in (["003", "002"], ["001", "004"]):
        for name in feeds:
            for file in files:
                shutil.copy(tmp_path / f"all_{name}" / f"{file}.parquet", tmp_path / name / f"{file}.parquet")
        sources = [history_stream.stream_table(spark, small, name, max_files=1, path=str(tmp_path / name))
                   for name in feeds]
        history_stream.start_history_stream(spark, small, out, trades=sources[0], ticks=sources[1]).awaitTermination()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in history_stream.current_report(spark, out).collect()}
    want = {tuple(r)[:3]: tuple(r)[3:] for r in history.score_price_history(spark, small).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in want)


def test_trades_of_a_hot_day_are_spread_over_tasks(spark):
    rows = [(i % 900, "beras", "bali", date(2023, 5, 1 + i % 2), 1.0, 2.0) for i in range(1000)]
    stored = spark.createDataFrame(
        rows, "trade_id long, komoditas string, provinsi string, tanggal date, quantity_kg double, amount_idr double")
    touched = stored.where("tanggal = '2023-05-01'").select(*price_stream.KEYS).distinct()
    totals = price_stream.changed_totals(stored, touched)
    assert [(r["tanggal"], r["sum_amount"], r["n_trades"]) for r in totals.collect()] == [(date(2023, 5, 1), 900.0, 450)]
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert any("trade_id" in keys for keys in re.findall(r"hashpartitioning\(([^)]*)\)", plan))


def test_history_stream_keeps_no_batch_in_memory(spark, small, tmp_path, monkeypatch):
    def refuse(self, *args):
        raise AssertionError("a batch may be larger than the memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    report = history_stream.score_history_stream(spark, small, str(tmp_path / "out"))
    assert report.count() == history.score_price_history(spark, small).count() > 0
