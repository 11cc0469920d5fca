"""Late feeds, malformed uploads and missing shared folders, with results written by hand."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from levelcast.functions.dates import parse_leading_date
from levelcast.functions.numbers import is_infinity, parse_decimal
from levelcast.plans import history, requests, uploads
from levelcast.session import work_dir
from levelcast.sources.uploads import split_fields
from levelcast.streaming import prices as price_stream
from levelcast.streaming import requests as request_stream


def _feed(spark, folder, batches):
    """Write each batch as one file, oldest first, and read them back one per trigger."""
    os.makedirs(folder)
    for number, rows in enumerate(batches):
        rows.coalesce(1).write.parquet(f"{folder}-{number}")
        part = next(f for f in os.listdir(f"{folder}-{number}") if f.endswith(".parquet"))
        shutil.copyfile(f"{folder}-{number}/{part}", f"{folder}/{number}.parquet")
        os.utime(f"{folder}/{number}.parquet", (time.time() - 100 + number,) * 2)
    return spark.readStream.schema(batches[0].schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_trades_count_however_late(spark, tmp_path):
    day = lambda y, m, d: dt.date(y, m, d)
    days = [[day(2024, 1, 1), day(2024, 1, 2)], [day(2042, 5, 1)], [day(2024, 3, 20)],
            [day(2024, 1, 1), day(2023, 6, 1)], [day(2024, 1, 1)]]
    number = iter(range(100))
    kind = ("trade_id long, komoditas string, provinsi string, tanggal date, quantity_kg double, "
            "amount_idr double, ingested_at timestamp_ntz")
    batches = [spark.createDataFrame([(next(number), "beras", "bali", d, 2.0, 10.0 + d.day,
                                       dt.datetime(2024, 1, 5)) for d in batch], kind) for batch in days]
    batches.append(batches[0])      # the first file is sent again
    out = str(tmp_path / "out")
    for query in price_stream.start_price_stream(spark, "", out, source=_feed(spark, str(tmp_path / "in"), batches)):
        query.awaitTermination()
    got = {r["tanggal"]: r["n_trades"] for r in price_stream.current_prices(spark, out).collect()}
    assert got == {day(2024, 1, 1): 3, day(2024, 1, 2): 1, day(2042, 5, 1): 1, day(2024, 3, 20): 1,
                   day(2023, 6, 1): 1}


def test_requests_are_scored_however_late(spark, small, tmp_path):
    rows = spark.read.parquet(f"{small}/score_requests.parquet")
    parts = [rows.where(F.pmod(F.dayofyear("submitted_at"), F.lit(4)) == i) for i in (3, 2, 1, 0)]
    out = str(tmp_path / "out")
    request_stream.start_request_stream(
        spark, small, out, source=_feed(spark, str(tmp_path / "in"), [*parts, parts[0]])).awaitTermination()
    got = request_stream.read_stream_output(spark, out)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, requests.score_requests(spark, small).collect()))


def test_numbers_and_dates(spark):
    texts = ["1e999", "-1e999", "1e3", "inf", "12d", "2024-01-01", "2024-01-01 foo", "2024-01-01T",
             "2024-01-01T01:00:00+07:00", "2024-01-01 10:30", "2024-02-30"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_decimal("t"), is_infinity("t"), parse_leading_date("t")).collect()
    first = dt.date(2024, 1, 1)
    assert [r[0] for r in rows] == [None, None, 1000.0] + [None] * 8
    assert [r[1] for r in rows] == [True, True, False, True] + [False] * 7
    assert [r[2] for r in rows] == [None] * 5 + [first, None, None, first, first, None]


def test_fields_of_long_lines(spark):
    lines = ['a,"b,c",', ',', '', '"say ""hi""",x', '"' + '""' * 50_000 + '"', "," * 100_000]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(
        split_fields(F.col("line"))).collect()]
    assert got[:4] == [["a", "b,c", ""], ["", ""], [""], ['say "hi"', "x"]]
    assert got[4] == ['"' * 50_000] and got[5] == [""] * 100_001


def test_uploads_without_usable_names_fail(spark, small, tmp_path):
    base = str(tmp_path / "base")
    os.makedirs(base)
    for name in os.listdir(small):
        if name.startswith("bundle_"):
            os.symlink(os.path.join(small, name), os.path.join(base, name))
    from levelcast import schema
    numbers = list(schema.NUMERIC_FEATURES)
    ones = ",".join("1" for _ in numbers)
    head = "tanggal,komoditas,provinsi," + ",".join(numbers)
    files = {1: [head, f"2024-01-01,beras medium,dki jakarta,{ones}"],
             2: [head.replace("komoditas,", ""), f"2024-01-01,dki jakarta,{ones}"],
             3: [head, f"2024-01-01,,dki jakarta,{ones}"],
             4: [head, f"2024-01-01,beras medium,dki jakarta,1e999{ones[1:]}"],
             5: [head, f"2024-01-01,0,0,{ones}", f"2024-01-01,,1,{ones}"]}
    spark.createDataFrame([(k, i, line) for k, v in files.items() for i, line in enumerate(v)],
                          "upload_id long, line_no int, line string").write.parquet(f"{base}/upload_lines.parquet")
    bad = {r["upload_id"]: r["reason"] for r in uploads.reject_bad_uploads(spark, base).collect()}
    assert bad == {2: "missing_feature", 3: "unknown_category", 4: "infinite_number"}
    assert {r["upload_id"] for r in uploads.score_uploads(spark, base).select("upload_id").collect()} == {1, 5}


def test_cluster_without_shared_folder_fails():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_stored_daily_prices_hold_the_price(spark, small, tmp_path):
    paths = history.build_daily_prices_job(spark, small, str(tmp_path / "prices"))
    columns = ["komoditas", "provinsi", "tanggal", "harga", "n_trades"]
    stored = spark.read.parquet(paths["daily"]).select(columns)
    assert sorted(map(tuple, stored.collect())) == sorted(
        map(tuple, history.build_daily_prices(spark, small).select(columns).collect()))
