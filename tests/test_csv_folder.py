"""Scoring a folder of CSV files; all files are made up for the test."""

from __future__ import annotations

import csv
import io

import pytest

from levelcast import schema
from levelcast.plans.uploads import score_csv_folder
from levelcast.sources.csv_folder import read_records

HEADER = ["tanggal", "komoditas", "provinsi", *schema.NUMERIC_FEATURES, "catatan"]
ROW = ["2024-03-15", "beras medium", "dki jakarta", *["15000"] * len(schema.NUMERIC_FEATURES)]


def csv_text(rows, end="\n"):
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows(rows)
    return out.getvalue()


@pytest.fixture()
def folder(tmp_path):
    notes = ["plain", 'a "quoted"\nnote\r\nof, three lines', "", "x\n\n\ny", "last"]
    good = [HEADER, *([*ROW, n] for n in notes)]
    files = {
        "good.csv": csv_text(good), "crlf.csv": "﻿" + csv_text(good, "\r\n"),
        "blank.csv": "\n\r\n" + csv_text(good).replace("plain\n", "plain\n\n \n") + "\n",
        "no_end.csv": csv_text(good).rstrip("\n"), "empty.csv": "",
        "unclosed.csv": csv_text(good) + '"', "unknown.csv": csv_text([HEADER, [*ROW[:1], "tulip", *ROW[2:], "z"]]),
        "short.csv": "tanggal,komoditas\n2024-01-01,beras medium\n",
    }
    place = tmp_path / "in"
    place.mkdir()
    for name, text in files.items():
        (place / name).write_bytes(text.encode())
    return str(place), good


@pytest.mark.parametrize("block_bytes", ["128m", "500"])
def test_records_survive_line_breaks_and_blocks(spark, folder, block_bytes):
    place, good = folder
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        records, failed = read_records(spark, place)
        rows = records.collect()
        assert {(r[0], r[1]) for r in failed.collect()} == {
            ("empty.csv", "missing_feature"), ("unclosed.csv", "unclosed_quote")}
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    for name in ("good.csv", "crlf.csv", "blank.csv", "no_end.csv"):
        own = sorted((r["line_no"], r["line"]) for r in rows if r["upload_id"] == name)
        assert [n for n, _ in own] == list(range(len(good)))
        assert [next(csv.reader(io.StringIO(line, newline=""))) for _, line in own] == good


def test_each_file_gets_its_result(spark, folder, small, tmp_path):
    place, good = folder
    out = str(tmp_path / "out")
    scores = score_csv_folder(spark, place, small, out).collect()
    assert {(r["file"], r["row_no"]) for r in scores} == {
        (f, n) for f in ("good.csv", "crlf.csv", "blank.csv", "no_end.csv") for n in range(1, len(good))}
    assert len({r["prediksi"] for r in scores}) == 1
    assert {r[0]: r[1] for r in spark.read.parquet(f"{out}/failed").collect()} == {
        "empty.csv": "missing_feature", "unclosed.csv": "unclosed_quote", "unknown.csv": "unknown_category",
        "short.csv": "missing_feature"}
    assert {r[1] for r in spark.read.parquet(f"{out}/counts").collect()} == {len(good) - 1}
    parts = sorted((tmp_path / "out/files/upload_id=good.csv").glob("part-*"))
    text = b"".join(p.read_bytes() for p in parts).decode()
    written = list(csv.reader(io.StringIO(text, newline="")))
    assert written[0] == [*HEADER, "prediksi", "proba_Rendah", "proba_Sedang", "proba_Tinggi"]
    assert [r[:len(HEADER)] for r in written[1:]] == good[1:]
