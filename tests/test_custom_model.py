"""Scoring with a caller-supplied model object."""

from __future__ import annotations

import numpy as np

from levelcast.plans import requests
from tests.conftest import assert_rows_match, duck
from levelcast.plans import oracles


class FixedLinearModel:
    """A made-up softmax-linear model with fixed weights, for the test."""

    def __init__(self, n_features: int):
        rng = np.random.default_rng(3)
        self.w = rng.normal(size=(n_features, 3))
        self.classes_ = np.array([0, 1, 2])

    def predict_proba(self, x):
        z = np.asarray(x) @ self.w
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, x):
        # Its own rule: the last class wins ties, unlike argmax.
        p = self.predict_proba(x)
        return self.classes_[len(self.classes_) - 1 - np.argmax(p[:, ::-1], axis=1)]


def test_default_model_reproduces_score_requests(spark, small):
    got = requests.score_custom_model(spark, small)
    assert_rows_match(got, duck(small), oracles.scored_requests_sql(), ["request_id"])


def test_caller_model_matches_brute_force(spark, small):
    features = requests.prepare_request_features(spark, small)
    cols = [c for c in features.columns if c != "request_id"]
    model = FixedLinearModel(len(cols))
    got = {r["request_id"]: r for r in requests.score_custom_model(spark, small, model).collect()}
    rows = features.collect()
    x = np.array([[float(r[c]) for c in cols] for r in rows])
    p = model.predict_proba(x)
    labels = ["Rendah", "Sedang", "Tinggi"]
    pred = model.predict(x)
    assert len(got) == len(rows)
    for r, pi, ci in zip(rows, p, pred):
        g = got[r["request_id"]]
        assert g["prediksi"] == labels[ci]
        assert np.allclose([g["proba_Rendah"], g["proba_Sedang"], g["proba_Tinggi"]], pi)
