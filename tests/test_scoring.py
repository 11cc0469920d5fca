"""Golden scoring cases and edge cases of request preparation."""

from __future__ import annotations

import datetime
import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from levelcast.functions.calendar import calendar_parts
from levelcast.functions.dates import parse_leading_date
from levelcast.functions.numbers import is_infinity, parse_decimal
from levelcast.functions.text import normalize_name
from levelcast.operators import trees
from levelcast.operators.lags import with_price_lags
from levelcast.operators.requests import feature_getter, prepare_requests
from levelcast.plans import requests as req
from levelcast.sources.bundles import BundleError, Node, check_bundles, load_bundle
from tests.fixture_bundle import request_rows, write_fixture_bundle


@pytest.fixture(scope="module")
def bundle_dir(spark, tmp_path_factory):
    return write_fixture_bundle(spark, str(tmp_path_factory.mktemp("bundle")))


@pytest.fixture(scope="module")
def bundle(spark, bundle_dir):
    return load_bundle(spark, bundle_dir, "fx")


def scored(spark, bundle, rows):
    df = request_rows(spark, rows)
    prepared = prepare_requests(df, bundle, "2024-03-15")
    out = trees.score(prepared, bundle, feature_getter)
    return {r["request_id"]: r for r in out.collect()}


GOLDEN = [  # (request, Rendah, Sedang, Tinggi, label)
    ({"request_id": 1, "harga_lag_1": 15000.0}, 0.274069, 0.451863, 0.274069, "Sedang"),
    ({"request_id": 2, "harga_lag_1": 300.0}, 0.506480, 0.307196, 0.186324, "Rendah"),
    ({"request_id": 3, "harga_lag_1": 16200.0}, 0.186324, 0.307196, 0.506480, "Tinggi"),
    ({"request_id": 4, "mode": "advanced", "kurs_usdidr": 16000.0},
     0.333333, 0.333333, 0.333333, "Rendah"),
    ({"request_id": 5, "mode": "advanced", "harga_lag_1": None},
     0.274069, 0.451863, 0.274069, "Sedang"),
]


def test_golden_request_probabilities(spark, bundle):
    out = scored(spark, bundle, [g[0] for g in GOLDEN])
    for row, lo, mid, hi, label in GOLDEN:
        r = out[row["request_id"]]
        assert math.isclose(r["proba_Rendah"], lo, abs_tol=1e-6)
        assert math.isclose(r["proba_Sedang"], mid, abs_tol=1e-6)
        assert math.isclose(r["proba_Tinggi"], hi, abs_tol=1e-6)
        assert r["prediksi"] == label
        assert math.isclose(sum(r[trees.PROBA]), 1.0, abs_tol=1e-12)


def test_standard_mode_estimates_lags_and_ignores_supplied_ones(spark, bundle):
    out = scored(spark, bundle, [
        {"request_id": 1, "harga_lag_1": 15000.0, "harga_lag_7": 1.0, "harga_lag_30": 1.0}])
    assert out[1]["_in_harga_lag_7"] == pytest.approx((14800 - 14000) / 4000)
    assert out[1]["_in_harga_lag_30"] == pytest.approx((14500 - 13000) / 4000)


def test_lag_thirty_stops_at_zero(spark, bundle):
    out = scored(spark, bundle, [{"request_id": 1, "harga_lag_1": 300.0}])
    assert out[1]["_in_harga_lag_30"] == pytest.approx(-13000 / 4000)


def test_rejections(spark, bundle):
    # Made-up dirty requests: unknown names, empty and padded names, negative prices.
    out = scored(spark, bundle, [
        {"request_id": 1, "komoditas": "kopi"},
        {"request_id": 2, "komoditas": ""},
        {"request_id": 3, "komoditas": "\t Beras MEDIUM \n", "harga_lag_1": 15000.0},
        {"request_id": 4, "harga_lag_1": -1.0},
        {"request_id": 5, "mode": "advanced", "harga_lag_7": -1.0},
        {"request_id": 6, "harga_lag_7": -1.0, "harga_lag_1": 15000.0},
        {"request_id": 7, "komoditas": None, "provinsi": None, "tanggal": None},
    ])
    assert out[1]["_reasons"] == ["unknown_komoditas"]
    assert out[2]["_reasons"] == ["unknown_komoditas"]
    assert out[3]["_reasons"] == [] and out[3]["_in_komoditas"] == 1
    assert out[4]["_reasons"] == ["negative_price"]
    assert out[5]["_reasons"] == ["negative_price"]
    assert out[6]["_reasons"] == []
    assert out[7]["_reasons"] == [] and out[7]["_komoditas"] == "beras medium"
    assert out[7]["_tanggal"] == datetime.date(2024, 3, 15)


def test_defaults_fall_back_to_first_vocabulary_value(spark, tmp_path):
    base = write_fixture_bundle(spark, str(tmp_path))
    b = load_bundle(spark, base, "fx")
    assert b.default_value("komoditas") == "beras medium"
    trimmed = type(b)(**{**b.__dict__, "vocab": {**b.vocab, "komoditas": (("apel", 0),)}})
    assert trimmed.default_value("komoditas") == "apel"


def test_class_subset_gives_only_its_probabilities(spark, tmp_path):
    base = write_fixture_bundle(spark, str(tmp_path), class_ids=(0, 2))
    b = load_bundle(spark, base, "fx")
    out = scored(spark, b, [{"request_id": 1, "harga_lag_1": 300.0}])
    assert set(k for k in out[1].asDict() if k.startswith("proba_")) == {"proba_Rendah", "proba_Tinggi"}
    assert out[1]["prediksi"] == "Rendah"


def test_broken_bundle_is_refused(spark, tmp_path, bundle_dir):
    base = str(tmp_path)
    write_fixture_bundle(spark, base)
    trees_path = f"{base}/bundle_trees.parquet"
    broken = spark.read.parquet(f"{bundle_dir}/bundle_trees.parquet").filter("node <> 2")
    broken.toPandas().to_parquet(trees_path + ".tmp.parquet")
    spark.read.parquet(trees_path + ".tmp.parquet").write.mode("overwrite").parquet(trees_path)
    verdict = check_bundles(spark, base).collect()[0]
    assert not verdict["ok"] and verdict["problem"] == "missing_child_node"
    with pytest.raises(BundleError):
        load_bundle(spark, base, "fx")


def test_score_requests_job_writes_scored_and_rejected(spark, tmp_path, bundle_dir):
    request_rows(spark, [
        {"request_id": 1, "harga_lag_1": 15000.0},
        {"request_id": 1, "harga_lag_1": 15000.0},
        {"request_id": 2, "komoditas": "kopi"},
    ]).write.parquet(f"{bundle_dir}/score_requests.parquet", mode="overwrite")
    paths = req.score_requests_job(spark, bundle_dir, str(tmp_path / "out"), bundle_id="fx")
    scored_df, rejected = req.read_scored(spark, paths)
    assert [r["request_id"] for r in scored_df.collect()] == [1]
    assert [(r["request_id"], r["reason"]) for r in rejected.collect()] == [(2, "unknown_komoditas")]


CALENDAR = [
    ("2021-01-03", (1, 53, 3, 6)), ("2024-12-30", (12, 1, 30, 0)), ("2024-02-29", (2, 9, 29, 3)),
]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(d,) for d, _ in CALENDAR], "d string")
    out = df.select("d", *[c.alias(n) for n, c in calendar_parts(F.col("d").cast("date")).items()])
    got = {r["d"]: (r["month"], r["week"], r["day"], r["day_of_week"]) for r in out.collect()}
    assert got == dict(CALENDAR)


def test_date_parsing(spark):
    cases = {"2024-01-01T01:00:00+07:00": datetime.date(2024, 1, 1), "2024-02-30": None,
             "15/03/2024": None, "": None, "2024-03-15 10:00": datetime.date(2024, 3, 15),
             "2024-03-15x": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_leading_date("s").alias("d")).collect()}
    assert got == cases


def test_number_parsing(spark):
    cases = {" 12 ": 12.0, "1e3": 1000.0, "15.000": 15.0, ".5": 0.5, "-3.": -3.0,
             "x": None, "": None, "1,5": None, "12d": None, "1f": None, "0x1p3": None,
             "NaN": None, "inf": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_decimal("s").alias("v")).collect()}
    assert got == cases
    inf = df.select("s", is_infinity("s").alias("i")).collect()
    assert {r["s"] for r in inf if r["i"]} == {"inf"}


def test_normalisation_laws(spark):
    # Made-up raw names with tabs, newlines, ideographic and no-break spaces.
    raw = ["\t Beras MEDIUM \n", "beras  medium", "　Aceh ", "\x1cbali\x1f", "", "X"]
    df = spark.createDataFrame([(r,) for r in raw], "r string")
    once = df.select("r", normalize_name("r").alias("n"))
    twice = once.select("r", "n", normalize_name("n").alias("nn")).collect()
    got = {r["r"]: r["n"] for r in twice}
    assert all(r["n"] == r["nn"] for r in twice)
    assert got["\t Beras MEDIUM \n"] == "beras medium"
    assert got["beras  medium"] == "beras  medium"
    assert got["　Aceh "] == "aceh"
    assert got["\x1cbali\x1f"] == "bali"
    assert all(got[r] == r.strip().lower() for r in raw)


def test_lags_count_calendar_days(spark):
    df = spark.createDataFrame(
        [("beras", "aceh", datetime.date(2024, 1, d), float(d)) for d in (1, 2, 8)],
        "komoditas string, provinsi string, tanggal date, harga double")
    got = {r["tanggal"].day: r for r in with_price_lags(df).collect()}
    assert got[8]["harga_lag_1"] is None and got[8]["harga_lag_7"] == 1.0
    assert got[2]["harga_lag_1"] == 1.0 and got[2]["harga_lag_7"] is None


def test_scoring_plan_has_no_exchange_or_python(spark, bundle):
    df = request_rows(spark, [{"request_id": 1, "harga_lag_1": 15000.0}])
    out = trees.score(prepare_requests(df, bundle, "2024-03-15"), bundle, feature_getter)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("numpy_words", [0, 1000])
@pytest.mark.parametrize("split_rule, combine", [("lt", "softmax"), ("le", "mean")])
def test_trees_of_every_size_score_like_a_walk(spark, bundle, monkeypatch, split_rule, combine, numpy_words):
    monkeypatch.setattr(trees, "NUMPY_WORDS", numpy_words)
    pick = random.Random(5)

    def grow(depth: int) -> dict:
        """A tree with up to 2 ** depth leaves, made up for the test."""
        nodes, todo = {}, [(0, depth)]
        while todo:
            n, left = todo.pop()
            if left == 0 or n and pick.random() < 0.05:
                nodes[n] = Node(None, None, None, None, False, (pick.random(), pick.random(), pick.random()))
                continue
            nodes[n] = Node(pick.choice("abc"), pick.choice([None, *range(20)]), 2 * n + 1, 2 * n + 2,
                            pick.random() < 0.5, None)
            todo += [(2 * n + 1, left - 1), (2 * n + 2, left - 1)]
        return nodes

    model = replace(bundle, trees={t: grow(depth) for t, depth in enumerate([0, 1, 3, 6, 8, 9])}, price_scales={},
                    split_rule=split_rule, combine=combine, class_ids=(0, 1, 2))
    rows = [tuple(pick.choice([None, math.nan, -1.0, 25.0, pick.uniform(0, 20), float(pick.randrange(20))]) for _ in "abc")
            for _ in range(300)]

    def walk(nodes: dict, row: dict) -> tuple:
        node = nodes[0]
        while node.leaf is None:
            x, t = row[node.feature], node.threshold
            left = node.missing_left if x is None or math.isnan(x) else t is not None and (x < t or split_rule == "le" and x == t)
            node = nodes[node.left if left else node.right]
        return node.leaf

    scored_rows = trees.with_probabilities(spark.createDataFrame(rows, "a double, b double, c double"),
                                           model, F.col).collect()
    same = trees.BundleTreeModel(model, ["a", "b", "c"]).predict_proba(np.array(rows, "float64"))
    assert len(scored_rows) == len(rows)
    for r, other in zip(scored_rows, same):
        margins = np.sum([walk(t, r.asDict()) for t in model.trees.values()], axis=0)
        want = np.exp(margins) if combine == "softmax" else margins
        assert r[trees.PROBA] == pytest.approx(want / want.sum(), abs=1e-12)
        assert other == pytest.approx(want / want.sum(), abs=1e-12)


def test_python_and_dataframe_bundle_checks_agree(spark, odd, small):
    from levelcast.sources.bundles import _collect_bundle_rows, bundle_problem
    for base in (small, odd):
        for row in check_bundles(spark, base).collect():
            rows = _collect_bundle_rows(spark, base, row["bundle_id"])
            assert bundle_problem(rows) == row["problem"]
