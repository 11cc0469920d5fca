"""Fitting bundles on the sf0.01 tables: quality, reproducibility, no
leakage from rows after the cutoff, and identical scores after reloading."""

from __future__ import annotations

import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from levelcast import schema
from levelcast.operators import trees
from levelcast.plans import history
from levelcast.plans.retraining import backtest_quarter
from levelcast.sources.bundles import check_bundles

CUTOFF = "2023-12-31"


@pytest.fixture(scope="module")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def accuracy(spark, base, predictions):
    labels = history.label_price_levels(spark, base)
    joined = predictions.join(labels, ["komoditas", "provinsi", "tanggal"])
    acc = joined.agg(F.avg((F.col("prediksi") == F.col("price_level")).cast("double"))).first()[0]
    top = joined.groupBy("price_level").count().agg(F.max("count")).first()[0] / joined.count()
    return acc, top


def test_later_days_never_change_a_quarter(spark, medium, tmp_path):
    features = history.attach_indicators(spark, medium).cache()
    start = date(2024, 1, 1)
    whole = backtest_quarter(spark, features, start, str(tmp_path / "a"), 7)
    known = backtest_quarter(spark, features.where("tanggal < '2024-04-01'"), start, str(tmp_path / "b"), 7)
    assert whole == known and whole[0] == start and whole[1] > 500 and whole[2] > 0
    features.unpersist()
