"""Properties over generated requests (values made up for the tests)."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from levelcast import schema
from levelcast.operators import trees
from levelcast.operators.requests import feature_getter, prepare_requests
from levelcast.plans import uploads
from levelcast.sources.bundles import load_bundle
from levelcast.sources.tables import table_path
from tests.fixture_bundle import request_rows, write_fixture_bundle

NAMES = st.sampled_from(["beras medium", " Gula Pasir\t", "BAWANG MERAH", "kopi", "", None])
PROVS = st.sampled_from(["aceh", "DKI Jakarta ", "jawa barat", "papua tengah", None])
PRICE = st.one_of(st.none(), st.floats(-100, 60000, allow_nan=False))
MODE = st.sampled_from(["standard", "advanced"])
DATE = st.one_of(st.none(), st.dates(datetime.date(2021, 1, 1), datetime.date(2024, 12, 31)))


@st.composite
def request_lists(draw):
    n = draw(st.integers(1, 12))
    rows = []
    for i in range(n):
        row = {"request_id": i, "mode": draw(MODE), "komoditas": draw(NAMES),
               "provinsi": draw(PROVS), "tanggal": draw(DATE)}
        for f in schema.NUMERIC_FEATURES:
            row[f] = draw(PRICE) if f in schema.LAG_FEATURES else draw(
                st.one_of(st.none(), st.floats(0, 20000, allow_nan=False)))
        rows.append(row)
    return rows


@pytest.fixture(scope="module")
def fx(spark, tmp_path_factory):
    base = write_fixture_bundle(spark, str(tmp_path_factory.mktemp("props")))
    return base, load_bundle(spark, base, "fx")


SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=request_lists())
def test_probabilities_sum_to_one_and_scorers_agree(spark, fx, rows):
    _, bundle = fx
    df = request_rows(spark, rows)
    prepared = prepare_requests(df, bundle, "2024-03-15")
    used = sorted({n.feature for t in bundle.trees.values() for n in t.values() if n.leaf is None})
    scored = trees.with_probabilities(prepared, bundle, feature_getter).select(
        "request_id", F.col(trees.PROBA).alias("a"), *(feature_getter(f).cast("double") for f in used)).collect()
    other = trees.BundleTreeModel(bundle, used).predict_proba(np.array([r[2:] for r in scored], "float64"))
    got = {r["request_id"]: {"a": r["a"], "b": list(b)} for r, b in zip(scored, other)}
    assert len(got) == len(rows)
    for r in got.values():
        assert math.isclose(sum(r["a"]), 1.0, abs_tol=1e-12)
        assert r["a"] == pytest.approx(r["b"], abs=1e-12)


@SETTINGS
@given(rows=request_lists(), parts=st.integers(1, 5))
def test_partitioning_and_row_order_change_nothing(spark, fx, rows, parts):
    _, bundle = fx
    df = request_rows(spark, rows)
    a = trees.score(prepare_requests(df, bundle, "2024-03-15"), bundle, feature_getter)
    shuffled = df.repartition(parts).orderBy(F.rand(1))
    b = trees.score(prepare_requests(shuffled, bundle, "2024-03-15"), bundle, feature_getter)
    cols = ["request_id", "_reasons", "prediksi", trees.PROBA]
    assert sorted(map(tuple, a.select(*cols).collect())) == sorted(map(tuple, b.select(*cols).collect()))


COMPLETE = st.floats(1, 50000, allow_nan=False)


@SETTINGS
@given(values=st.lists(st.tuples(*[COMPLETE] * len(schema.NUMERIC_FEATURES)), min_size=1,
                       max_size=6),
       day=st.dates(datetime.date(2021, 1, 1), datetime.date(2024, 12, 31)))
def test_complete_advanced_requests_score_like_uploads(spark, fx, tmp_path_factory, values, day):
    base, bundle = fx
    feats = schema.NUMERIC_FEATURES
    rows = [{"request_id": i + 1, "mode": "advanced", "tanggal": day,
             **dict(zip(feats, v))} for i, v in enumerate(values)]
    df = request_rows(spark, rows)
    by_request = trees.score(prepare_requests(df, bundle, "2024-03-15"), bundle, feature_getter)
    header = ",".join(["komoditas", "provinsi", "tanggal"] + feats)
    lines = [(7, 0, header)] + [
        (7, i + 1, ",".join(["beras medium", "dki jakarta", day.isoformat()]
                            + [repr(x) for x in v])) for i, v in enumerate(values)]
    folder = str(tmp_path_factory.mktemp("uploads"))
    for name in ["bundle_models", "bundle_features", "bundle_vocab", "bundle_scaler",
                 "bundle_trees"]:
        spark.read.parquet(table_path(base, name)).write.parquet(table_path(folder, name))
    spark.createDataFrame(lines, "upload_id bigint, line_no int, line string").write.parquet(
        table_path(folder, "upload_lines"))
    by_upload = uploads.score_uploads(spark, folder, "fx")
    a = {r["request_id"]: (r["prediksi"], r["proba_Rendah"], r["proba_Tinggi"])
         for r in by_request.collect()}
    b = {r["line_no"]: (r["prediksi"], r["proba_Rendah"], r["proba_Tinggi"])
         for r in by_upload.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert a[k][1:] == pytest.approx(b[k][1:], abs=1e-12)
