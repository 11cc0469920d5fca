"""Every query against its reference SQL, on the small tables and on the
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from levelcast.plans import history, oracles, requests, uploads
from levelcast.sources import bundles
from tests.conftest import assert_rows_match, duck

# Queries whose bundle (v2) is broken in the odd copy, where they must fail.
NEEDS_V2 = {"predict_probabilities"}


def test_broken_bundle_fails_scoring(spark, odd):
    with pytest.raises(bundles.BundleError, match="missing_child_node"):
        requests.predict_probabilities(spark, odd)


MORE_CASES = [
    ("describe_bundles", bundles.describe_bundles, oracles.BUNDLE_SUMMARY_SQL, ["bundle_id"]),
    ("top_feature_importance", bundles.top_feature_importance, oracles.TOP_IMPORTANCE_SQL,
     ["bundle_id", "rank"]),
    ("decode_labels", bundles.decode_labels, oracles.DECODED_LABELS_SQL, ["bundle_id", "position"]),
    ("dedupe_requests", requests.dedupe_requests_query, oracles.DEDUPED_REQUESTS_SQL,
     ["request_id"]),
    ("calendar_features", requests.calendar_features, oracles.REQUEST_DATES_SQL, ["tanggal"]),
    ("reject_negative_prices", requests.reject_negative_prices, oracles.NEGATIVE_PRICES_SQL,
     ["request_id", "column"]),
    ("fill_request_defaults", requests.fill_request_defaults, oracles.request_defaults_sql(),
     ["request_id"]),
    ("impute_feature_means", requests.impute_feature_means, oracles.imputed_means_sql(),
     ["request_id"]),
    ("estimate_standard_lags", requests.estimate_standard_lags, oracles.estimated_lags_sql(),
     ["request_id"]),
    ("standardize_features", requests.standardize_features, oracles.standardized_features_sql(),
     ["request_id"]),
    ("reject_unknown_categories", requests.reject_unknown_categories,
     oracles.unknown_request_names_sql(), ["request_id", "field"]),
]


@pytest.mark.parametrize("name,query,sql,key", MORE_CASES, ids=[c[0] for c in MORE_CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_bundle_and_request_helpers(spark, request, folder, name, query, sql, key):
    base = request.getfixturevalue(folder)
    assert_rows_match(query(spark, base), duck(base), sql, key)


UPLOAD_AND_EDIT_CASES = [
    ("parse_uploads", uploads.parse_uploads, oracles.PARSED_UPLOADS_SQL, ["upload_id", "line_no"]),
    ("parse_upload_dates", uploads.parse_upload_dates, oracles.UPLOAD_DATES_SQL,
     ["upload_id", "line_no"]),
    ("coerce_upload_numbers", uploads.coerce_upload_numbers, oracles.upload_numbers_sql(),
     ["upload_id", "line_no", "feature"]),
    ("reject_bad_uploads", uploads.reject_bad_uploads, oracles.rejected_uploads_sql(),
     ["upload_id"]),
    ("prepare_upload_features", uploads.prepare_upload_features, oracles.upload_features_sql(),
     ["upload_id", "line_no"]),
    ("score_uploads", uploads.score_uploads, oracles.upload_scores_sql(), ["upload_id", "line_no"]),
    ("apply_request_edits", requests.apply_request_edits, oracles.EDITED_REQUESTS_SQL,
     ["request_id"]),
    ("edit_and_score_requests", requests.edit_and_score_requests, oracles.edited_scores_sql(),
     ["request_id"]),
]


@pytest.mark.parametrize("name,query,sql,key", UPLOAD_AND_EDIT_CASES,
                         ids=[c[0] for c in UPLOAD_AND_EDIT_CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_uploads_and_edits(spark, request, folder, name, query, sql, key):
    base = request.getfixturevalue(folder)
    assert_rows_match(query(spark, base), duck(base), sql, key)


def test_bundle_checks_match_reference_sql(spark, small, odd):
    for base in (small, odd):
        assert_rows_match(bundles.check_bundles(spark, base), duck(base),
                          oracles.BUNDLE_CHECKS_SQL, ["bundle_id"])


def test_probability_map_matches_reference_sql(spark, small):
    assert_rows_match(requests.probability_map(spark, small), duck(small),
                      oracles.probability_map_sql(), ["request_id"])


def test_request_template_matches_reference_sql(spark, small):
    got = requests.request_template(spark, small)
    expected = duck(small).sql(oracles.request_template_sql()).fetchall()
    assert [tuple(r) for r in got.collect()] == expected


def test_approx_terciles_within_rank_error(spark, data_root):
    import bisect
    import os
    base = os.path.join(data_root, "sf0.01")
    got = {r["komoditas"]: r for r in history.approx_price_terciles(spark, base).collect()}
    prices = history.build_daily_prices(spark, base).filter("tanggal <= '2023-12-31'")
    by_commodity: dict = {}
    for r in prices.select("komoditas", "harga").collect():
        by_commodity.setdefault(r["komoditas"], []).append(r["harga"])
    assert got.keys() == by_commodity.keys()
    for k, values in by_commodity.items():
        values.sort()
        n = len(values)
        assert got[k]["n"] == n and got[k]["q1"] <= got[k]["q2"]
        for q, p in ((got[k]["q1"], 1 / 3), (got[k]["q2"], 2 / 3)):
            assert q in values
            lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
