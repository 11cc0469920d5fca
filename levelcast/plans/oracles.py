"""Reference SQL (DuckDB dialect) stating what the queries return.

Each statement reads the input tables as views under their table names and
is an independent, row-by-row description of a query's result: trees are
walked with a recursive CTE rather than compiled, lags are found by date
arithmetic rather than windows. The tests compare every query with its
statement; they are not used by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def _text(name: str) -> str:
    return resources.files("levelcast.plans").joinpath("sql", f"{name}.sql").read_text()


def render(name: str, **params) -> str:
    return Template(_text(name)).safe_substitute(**params)


def _scored(bundle: str, run_date: str, mode: str | None, tail: str,
            requests: str = "score_requests") -> str:
    mode_filter = "true" if mode is None else f"mode = '{mode}'"
    return (render("prepared_requests", bundle=bundle, run_date=run_date, mode_filter=mode_filter,
                   requests=requests)
            + "\n" + render("tree_walk", bundle=bundle) + "\n" + tail)


def scored_requests_sql(bundle: str = "v1", run_date: str = "2024-03-15",
                        mode: str | None = None) -> str:
    """score_requests / score_standard_requests / score_advanced_requests."""
    return _scored(bundle, run_date, mode, "SELECT * FROM scored")


def request_probabilities_sql(bundle: str = "v2", run_date: str = "2024-03-15") -> str:
    """predict_probabilities: probabilities in class_ids order."""
    return _scored(bundle, run_date, None,
                   "SELECT request_id, list(p ORDER BY pos) AS probabilities FROM probs GROUP BY ALL")


def request_argmax_sql(bundle: str = "v1", run_date: str = "2024-03-15") -> str:
    """argmax_class: 1-based position and class id of the top probability."""
    return _scored(bundle, run_date, None,
                   "SELECT request_id, pos::INTEGER AS position, class_id::INTEGER AS class_id "
                   "FROM class_ranks WHERE rnk = 1")


def ranked_probabilities_sql(bundle: str = "v1", run_date: str = "2024-03-15") -> str:
    """rank_probabilities: (rank, Level, Prob) per request."""
    return _scored(bundle, run_date, None,
                   "SELECT request_id, rnk::INTEGER AS rank, label AS Level, p AS Prob FROM class_ranks")


def scored_counts_sql(bundle: str = "v1", run_date: str = "2024-03-15") -> str:
    """count_scored_rows."""
    return _scored(bundle, run_date, None,
                   "SELECT (SELECT count(*) FROM valid)::BIGINT AS scored, "
                   "(SELECT count(*) FROM x)::BIGINT - (SELECT count(*) FROM valid)::BIGINT AS rejected")


def label_counts_sql(bundle: str = "v1", run_date: str = "2024-03-15") -> str:
    """prediction_label_counts."""
    return _scored(bundle, run_date, None,
                   "SELECT komoditas, prediksi, count(*)::BIGINT AS requests FROM scored GROUP BY ALL")


def reject_summary_sql(bundle: str = "v1", run_date: str = "2024-03-15") -> str:
    """reject_summary: a request counts under each of its reasons."""
    return _scored(bundle, run_date, None, """
SELECT reason, count(*)::BIGINT AS requests FROM (
  SELECT request_id, 'unknown_komoditas' AS reason FROM x WHERE k_code IS NULL
  UNION ALL SELECT request_id, 'unknown_provinsi' FROM x WHERE p_code IS NULL
  UNION ALL SELECT request_id, 'negative_price' FROM x WHERE negative)
GROUP BY ALL""")


def appended_predictions_sql(bundle: str = "v1", run_date: str = "2024-03-15") -> str:
    """append_predictions: raw request columns, then the predictions."""
    return _scored(bundle, run_date, None, """
SELECT r.*, s.prediksi, s.proba_Rendah, s.proba_Sedang, s.proba_Tinggi
FROM req r JOIN scored s USING (request_id)""")


def formatted_results_sql(bundle: str = "v1", run_date: str = "2024-03-15") -> str:
    """format_results."""
    return _scored(bundle, run_date, None, """
SELECT request_id, upper(prediksi) AS level_text, strftime(tanggal, '%d %B %Y') AS date_text,
  printf('%.2f', greatest(proba_Rendah, proba_Sedang, proba_Tinggi)) AS prob_text,
  CASE prediksi WHEN 'Tinggi' THEN '#FF4B4B' WHEN 'Sedang' THEN '#F59E0B'
                WHEN 'Rendah' THEN '#10B981' ELSE '#111827' END AS main_color,
  CASE prediksi WHEN 'Tinggi' THEN '#FFF5F5' WHEN 'Sedang' THEN '#FFFBEB'
                WHEN 'Rendah' THEN '#ECFDF5' ELSE '#F3F4F6' END AS bg_color,
  komoditas, provinsi
FROM scored""")


def encoded_categories_sql(bundle: str = "v1", run_date: str = "2024-03-15") -> str:
    """encode_categories."""
    return _scored(bundle, run_date, None,
                   "SELECT request_id, k_code::INTEGER AS komoditas_code, p_code::INTEGER AS provinsi_code "
                   "FROM x WHERE k_code IS NOT NULL AND p_code IS NOT NULL")


def prepared_features_sql(bundle: str = "v1", run_date: str = "2024-03-15") -> str:
    """prepare_request_features: codes, calendar parts and z-scores."""
    return _scored(bundle, run_date, None, """
SELECT * FROM (
  SELECT v.request_id, v.k_code::INTEGER AS komoditas, v.p_code::INTEGER AS provinsi,
    month(v.t_used)::INTEGER AS month, weekofyear(v.t_used)::INTEGER AS week,
    day(v.t_used)::INTEGER AS day, (isodow(v.t_used) - 1)::INTEGER AS day_of_week,
    i.feature, i.z
  FROM valid v JOIN inputs i USING (request_id)
  WHERE i.feature NOT IN ('komoditas', 'provinsi', 'month', 'week', 'day', 'day_of_week'))
PIVOT (first(z) FOR feature IN ('harga_lag_1', 'harga_lag_7', 'harga_lag_30', 'kurs_usdidr',
  'kurs_myrusd', 'kurs_sgdusd', 'kurs_thbusd', 'google_trend', 'global_crude_oil',
  'global_natural_gas', 'global_coal', 'global_palm_oil', 'global_sugar', 'global_wheat'))""")


def _history(tail: str, cutoff: str = "2023-12-31") -> str:
    head = render("price_history", cutoff=cutoff)
    return head + "\nunused AS (SELECT 1)\n" + tail


DEDUPED_TRADES_SQL = "SELECT DISTINCT * FROM market_trades"

TRADE_STATUS_SQL = _history("""
SELECT t.trade_id,
  CASE WHEN t.komoditas IS NULL OR v.komoditas = '' THEN 'missing_komoditas'
       WHEN t.provinsi IS NULL OR v.provinsi = '' THEN 'missing_provinsi'
       WHEN t.tanggal IS NULL THEN 'missing_tanggal'
       WHEN t.quantity_kg IS NULL OR isnan(t.quantity_kg) THEN 'missing_quantity'
       WHEN t.amount_idr IS NULL OR isnan(t.amount_idr) THEN 'missing_amount'
       WHEN t.quantity_kg <= 0 THEN 'bad_quantity'
       WHEN t.amount_idr <= 0 THEN 'bad_amount'
       ELSE 'ok' END AS status
FROM t JOIN v USING (trade_id)""")

DAILY_PRICES_SQL = _history("SELECT * FROM daily")

MARKET_DAILY_PRICES_SQL = _history("""
SELECT market_id, komoditas, tanggal, sum(amount_idr) / sum(quantity_kg) AS harga,
       count(*)::BIGINT AS n_trades
FROM valid_trades GROUP BY ALL""")

PRICE_LAGS_SQL = _history("SELECT * FROM lags")

LAG_COVERAGE_SQL = _history("""
SELECT komoditas, provinsi, count(*)::BIGINT AS days,
  count(*) FILTER (WHERE harga_lag_1 IS NOT NULL AND harga_lag_7 IS NOT NULL
                   AND harga_lag_30 IS NOT NULL)::BIGINT AS with_all_lags,
  min(tanggal) AS first_day, max(tanggal) AS last_day
FROM lags GROUP BY ALL""")

LATEST_READINGS_SQL = _history("SELECT * FROM readings")

DAILY_INDICATORS_SQL = _history("SELECT * FROM daily_ind")

ATTACHED_INDICATORS_SQL = _history("SELECT * FROM attached")

PRICE_LEVELS_SQL = _history(
    "SELECT komoditas, provinsi, tanggal, harga, price_level FROM labelled")

TRAINING_SET_SQL = _history("SELECT * FROM training")

TRAINING_VOCABULARY_SQL = _history("""
SELECT field, value, (row_number() OVER (PARTITION BY field ORDER BY value) - 1)::INTEGER AS code
FROM (SELECT DISTINCT 'komoditas' AS field, komoditas AS value FROM training
      UNION SELECT DISTINCT 'provinsi', provinsi FROM training
      UNION SELECT DISTINCT 'price_level', price_level FROM training)""")

TRAINING_SCALER_SQL = _history("""
SELECT (CASE feature WHEN 'harga_lag_1' THEN 0 WHEN 'harga_lag_7' THEN 1 WHEN 'harga_lag_30' THEN 2
  WHEN 'kurs_usdidr' THEN 3 WHEN 'kurs_myrusd' THEN 4 WHEN 'kurs_sgdusd' THEN 5
  WHEN 'kurs_thbusd' THEN 6 WHEN 'google_trend' THEN 7 WHEN 'global_crude_oil' THEN 8
  WHEN 'global_natural_gas' THEN 9 WHEN 'global_coal' THEN 10 WHEN 'global_palm_oil' THEN 11
  WHEN 'global_sugar' THEN 12 ELSE 13 END)::INTEGER AS position,
  feature, avg(x) AS mean,
  CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM (UNPIVOT (SELECT harga_lag_1, harga_lag_7, harga_lag_30, kurs_usdidr, kurs_myrusd,
                      kurs_sgdusd, kurs_thbusd, google_trend, global_crude_oil,
                      global_natural_gas, global_coal, global_palm_oil, global_sugar,
                      global_wheat FROM training)
      ON COLUMNS(*) INTO NAME feature VALUE x)
GROUP BY feature""")

NORMALISED_NAMES_SQL = """
SELECT DISTINCT field, raw,
  lower(regexp_replace(raw,
    '^[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f}\\x{85}\\p{Z}]+|[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f}\\x{85}\\p{Z}]+$',
    '', 'g')) AS normalised
FROM (SELECT 'komoditas' AS field, komoditas AS raw FROM market_trades
      UNION ALL SELECT 'provinsi', provinsi FROM market_trades
      UNION ALL SELECT 'komoditas', komoditas FROM score_requests
      UNION ALL SELECT 'provinsi', provinsi FROM score_requests)
WHERE raw IS NOT NULL"""


def unknown_trade_names_sql(bundle: str = "v1") -> str:
    """unknown_category_values."""
    return _history(f"""
SELECT field, value, count(DISTINCT trade_id)::BIGINT AS trades FROM (
  SELECT trade_id, 'komoditas' AS field, komoditas AS value FROM v
  UNION ALL SELECT trade_id, 'provinsi', provinsi FROM v)
WHERE value IS NOT NULL
  AND (field, value) NOT IN (SELECT field, value FROM bundle_vocab WHERE bundle_id = '{bundle}')
GROUP BY ALL""")


def history_scores_sql(bundle: str = "v1") -> str:
    """score_price_history: every labelled day the bundle's names cover."""
    return (render("price_history", cutoff="2023-12-31")
            + render("history_scores", bundle=bundle, row_filter="true")
            + render("tree_walk", bundle=bundle)
            + "\nSELECT komoditas, provinsi, tanggal, prediksi, proba_Rendah, proba_Sedang,"
              " proba_Tinggi FROM scored")


def backtest_sql(bundle: str = "v1", cutoff: str = "2023-12-31") -> str:
    """backtest_bundle: realised level vs prediction after the cutoff."""
    return (render("price_history", cutoff=cutoff)
            + render("history_scores", bundle=bundle,
                     row_filter=f"l.tanggal > DATE '{cutoff}' AND l.price_level IS NOT NULL")
            + render("tree_walk", bundle=bundle)
            + "\nSELECT h.price_level AS actual, s.prediksi, count(*)::BIGINT AS rows"
              " FROM scored s JOIN hrows h USING (request_id) GROUP BY ALL")


TOP_IMPORTANCE_SQL = """
SELECT bundle_id, rank::INTEGER AS rank, feature AS Fitur, importance AS Importance FROM (
  SELECT *, row_number() OVER (PARTITION BY bundle_id ORDER BY importance DESC, position) AS rank
  FROM (SELECT DISTINCT * FROM bundle_features) WHERE importance IS NOT NULL)
WHERE rank <= 12"""

DECODED_LABELS_SQL = """
SELECT m.bundle_id, m.position::INTEGER AS position, m.class_id::INTEGER AS class_id, v.value AS label
FROM (SELECT bundle_id, generate_subscripts(class_ids, 1) AS position, unnest(class_ids) AS class_id
      FROM (SELECT DISTINCT bundle_id, class_ids FROM bundle_models)) m
LEFT JOIN (SELECT DISTINCT bundle_id, value, code FROM bundle_vocab WHERE field = 'price_level') v
  ON v.bundle_id = m.bundle_id AND v.code = m.class_id"""

BUNDLE_SUMMARY_SQL = """
SELECT m.bundle_id, coalesce(m.task_type, 'classification') AS task,
  coalesce(m.target, 'price_level') AS target,
  coalesce(c.classes, []::VARCHAR[]) AS classes,
  coalesce(f.n_features, 0)::INTEGER AS n_features,
  coalesce(f.features, []::VARCHAR[]) AS features
FROM bundle_models m
LEFT JOIN (SELECT bundle_id, list(value ORDER BY code) AS classes
           FROM (SELECT DISTINCT * FROM bundle_vocab) WHERE field = 'price_level'
           GROUP BY ALL) c USING (bundle_id)
LEFT JOIN (SELECT bundle_id, count(*) AS n_features, list(feature ORDER BY position) AS features
           FROM (SELECT DISTINCT * FROM bundle_features) GROUP BY ALL) f USING (bundle_id)"""

DEDUPED_REQUESTS_SQL = "SELECT DISTINCT * FROM score_requests"

REQUEST_DATES_SQL = """
SELECT DISTINCT tanggal, month(tanggal)::INTEGER AS month, weekofyear(tanggal)::INTEGER AS week,
  day(tanggal)::INTEGER AS day, (isodow(tanggal) - 1)::INTEGER AS day_of_week
FROM score_requests WHERE tanggal IS NOT NULL"""

NEGATIVE_PRICES_SQL = """
SELECT request_id, col AS "column" FROM (
  SELECT DISTINCT request_id, mode, harga_lag_1, harga_lag_7, harga_lag_30 FROM score_requests)
UNPIVOT (v FOR col IN (harga_lag_1, harga_lag_7, harga_lag_30))
WHERE v < 0 AND (col = 'harga_lag_1' OR mode <> 'standard')"""


def request_defaults_sql(bundle: str = "v1", run_date: str = "2024-03-15") -> str:
    """fill_request_defaults."""
    return _scored(bundle, run_date, None, """
SELECT r.request_id, coalesce(r.komoditas, d.dk) AS komoditas,
  coalesce(r.provinsi, d.dp) AS provinsi, coalesce(r.tanggal, DATE '""" + run_date + """') AS tanggal
FROM req r, dflt d""")


def imputed_means_sql(bundle: str = "v1") -> str:
    """impute_feature_means: NULL numeric inputs take scaler means."""
    return _scored(bundle, "2024-03-15", None, """
SELECT * FROM (
  SELECT r.request_id, u.feature, coalesce(u.raw, s.mean) AS v
  FROM (SELECT DISTINCT * FROM score_requests) r0
  JOIN (SELECT * FROM (SELECT DISTINCT request_id, harga_lag_1, harga_lag_7, harga_lag_30,
          kurs_usdidr, kurs_myrusd, kurs_sgdusd, kurs_thbusd, google_trend, global_crude_oil,
          global_natural_gas, global_coal, global_palm_oil, global_sugar, global_wheat
          FROM score_requests)
        UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (request_id))))) u
    ON u.request_id = r0.request_id
  JOIN sc s USING (feature)
  JOIN (SELECT DISTINCT request_id FROM score_requests) r ON r.request_id = r0.request_id)
PIVOT (first(v) FOR feature IN ('harga_lag_1', 'harga_lag_7', 'harga_lag_30', 'kurs_usdidr',
  'kurs_myrusd', 'kurs_sgdusd', 'kurs_thbusd', 'google_trend', 'global_crude_oil',
  'global_natural_gas', 'global_coal', 'global_palm_oil', 'global_sugar', 'global_wheat'))""")


def estimated_lags_sql(bundle: str = "v1") -> str:
    """estimate_standard_lags."""
    return _scored(bundle, "2024-03-15", "standard",
                   "SELECT request_id, harga_lag_1, harga_lag_7, harga_lag_30 FROM x")


def standardized_features_sql(bundle: str = "v2") -> str:
    """standardize_features: advanced requests, imputed, then z-scores."""
    return _scored(bundle, "2024-03-15", "advanced", """
SELECT * FROM (SELECT request_id, feature, (v - mean) / scale AS z FROM filled)
PIVOT (first(z) FOR feature IN ('harga_lag_1', 'harga_lag_7', 'harga_lag_30', 'kurs_usdidr',
  'kurs_myrusd', 'kurs_sgdusd', 'kurs_thbusd', 'google_trend', 'global_crude_oil',
  'global_natural_gas', 'global_coal', 'global_palm_oil', 'global_sugar', 'global_wheat'))""")


def unknown_request_names_sql(bundle: str = "v1") -> str:
    """reject_unknown_categories: raw value and the first 12 valid values."""
    return _scored(bundle, "2024-03-15", None, """
SELECT n.request_id, f.field, CASE f.field WHEN 'komoditas' THEN coalesce(n.komoditas, d.dk)
                                          ELSE coalesce(n.provinsi, d.dp) END AS value,
  (SELECT list(value ORDER BY code)[1:12] FROM voc WHERE voc.field = f.field) AS examples
FROM norm n, dflt d, (VALUES ('komoditas'), ('provinsi')) f(field)
WHERE (f.field = 'komoditas' AND n.k_n NOT IN (SELECT value FROM voc WHERE field = 'komoditas'))
   OR (f.field = 'provinsi' AND n.p_n NOT IN (SELECT value FROM voc WHERE field = 'provinsi'))""")


def _uploads(bundle: str, tail: str) -> str:
    return render("upload_lines", bundle=bundle) + "\nunused AS (SELECT 1)\n" + tail


PARSED_UPLOADS_SQL = _uploads("v1", """
SELECT upload_id, line_no, MAP(header, vals) AS fields FROM ok_lines""")

UPLOAD_DATES_SQL = _uploads("v1", """
SELECT upload_id, line_no, date_column,
  CASE WHEN regexp_matches(vals[list_position(header, date_column)],
                           '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
       THEN TRY_CAST(vals[list_position(header, date_column)][1:10] AS DATE) END AS tanggal
FROM ok_lines WHERE date_column IS NOT NULL""")


def upload_numbers_sql(bundle: str = "v1") -> str:
    """coerce_upload_numbers: infinities are flagged and NULL."""
    return _uploads(bundle, """
SELECT upload_id, line_no, feature, CASE WHEN is_infinite THEN NULL ELSE value END AS value,
  is_infinite
FROM numbers WHERE present""")


def rejected_uploads_sql(bundle: str = "v1") -> str:
    """reject_bad_uploads."""
    return _uploads(bundle, "SELECT upload_id, reason FROM verdicts WHERE reason IS NOT NULL")


def upload_features_sql(bundle: str = "v1") -> str:
    """prepare_upload_features (the v1 feature order)."""
    return _uploads(bundle, """
SELECT * FROM (
  SELECT c.*, z.feature, z.z FROM calendar c JOIN zs z USING (upload_id, line_no))
PIVOT (first(z) FOR feature IN ('harga_lag_1', 'harga_lag_7', 'harga_lag_30', 'kurs_usdidr',
  'kurs_myrusd', 'kurs_sgdusd', 'kurs_thbusd', 'google_trend', 'global_crude_oil',
  'global_natural_gas', 'global_coal', 'global_palm_oil', 'global_sugar', 'global_wheat'))""")


def upload_scores_sql(bundle: str = "v1") -> str:
    """score_uploads: accepted lines through the tree walk, no imputation."""
    return _uploads(bundle, """
valid AS (
  SELECT upload_id, line_no, CAST(upload_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR) AS request_id,
    NULL::DATE AS t_used, NULL AS k_n, NULL AS p_n
  FROM calendar),
inputs AS (
  SELECT CAST(upload_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR) AS request_id, feature, z FROM zs
  UNION ALL
  SELECT CAST(upload_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR), f, v
  FROM calendar
  UNPIVOT INCLUDE NULLS (v FOR f IN (komoditas, provinsi, month, week, day, day_of_week))),
""").replace("\nunused AS (SELECT 1)\n", "\n") + render("tree_walk", bundle=bundle) + """
SELECT v.upload_id, v.line_no, s.prediksi, s.proba_Rendah, s.proba_Sedang, s.proba_Tinggi
FROM scored s JOIN valid v USING (request_id)"""


EDITED_REQUESTS_SQL = """
SELECT coalesce(r.request_id, w.request_id) AS request_id,
  CASE WHEN w.op = 'upsert' THEN coalesce(r.submitted_at, w.edited_at) ELSE r.submitted_at END
    AS submitted_at,
  CASE WHEN w.op = 'upsert' THEN w.mode ELSE r.mode END AS mode,
  CASE WHEN w.op = 'upsert' THEN w.komoditas ELSE r.komoditas END AS komoditas,
  CASE WHEN w.op = 'upsert' THEN w.provinsi ELSE r.provinsi END AS provinsi,
  CASE WHEN w.op = 'upsert' THEN w.tanggal ELSE r.tanggal END AS tanggal,
  CASE WHEN w.op = 'upsert' THEN w.harga_lag_1 ELSE r.harga_lag_1 END AS harga_lag_1,
  CASE WHEN w.op = 'upsert' THEN w.harga_lag_7 ELSE r.harga_lag_7 END AS harga_lag_7,
  CASE WHEN w.op = 'upsert' THEN w.harga_lag_30 ELSE r.harga_lag_30 END AS harga_lag_30,
  CASE WHEN w.op = 'upsert' THEN w.kurs_usdidr ELSE r.kurs_usdidr END AS kurs_usdidr,
  CASE WHEN w.op = 'upsert' THEN w.kurs_myrusd ELSE r.kurs_myrusd END AS kurs_myrusd,
  CASE WHEN w.op = 'upsert' THEN w.kurs_sgdusd ELSE r.kurs_sgdusd END AS kurs_sgdusd,
  CASE WHEN w.op = 'upsert' THEN w.kurs_thbusd ELSE r.kurs_thbusd END AS kurs_thbusd,
  CASE WHEN w.op = 'upsert' THEN w.google_trend ELSE r.google_trend END AS google_trend,
  CASE WHEN w.op = 'upsert' THEN w.global_crude_oil ELSE r.global_crude_oil END AS global_crude_oil,
  CASE WHEN w.op = 'upsert' THEN w.global_natural_gas ELSE r.global_natural_gas END AS global_natural_gas,
  CASE WHEN w.op = 'upsert' THEN w.global_coal ELSE r.global_coal END AS global_coal,
  CASE WHEN w.op = 'upsert' THEN w.global_palm_oil ELSE r.global_palm_oil END AS global_palm_oil,
  CASE WHEN w.op = 'upsert' THEN w.global_sugar ELSE r.global_sugar END AS global_sugar,
  CASE WHEN w.op = 'upsert' THEN w.global_wheat ELSE r.global_wheat END AS global_wheat
FROM (SELECT DISTINCT * FROM score_requests) r
FULL OUTER JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                                              ORDER BY edited_at DESC, edit_id DESC) AS rn
                 FROM request_edits) WHERE rn = 1) w
  ON w.request_id = r.request_id
WHERE w.op IS NULL OR w.op = 'upsert'"""


def edited_scores_sql(bundle: str = "v1", run_date: str = "2024-03-15") -> str:
    """edit_and_score_requests: the edited table scored as score_requests."""
    return _scored(bundle, run_date, None, "SELECT * FROM scored",
                   requests="(" + EDITED_REQUESTS_SQL + ")")


BUNDLE_CHECKS_SQL = """
WITH m AS (SELECT DISTINCT * FROM bundle_models),
f AS (SELECT DISTINCT * FROM bundle_features),
v AS (SELECT DISTINCT * FROM bundle_vocab),
s AS (SELECT DISTINCT * FROM bundle_scaler),
t AS (SELECT DISTINCT * FROM bundle_trees),
checks AS (
  SELECT m.bundle_id,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.bundle_id = m.bundle_id) THEN 'no_features'
      WHEN NOT EXISTS (SELECT 1 FROM v WHERE v.bundle_id = m.bundle_id) THEN 'no_vocabulary'
      WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.bundle_id = m.bundle_id) THEN 'no_scaler'
      WHEN NOT EXISTS (SELECT 1 FROM t WHERE t.bundle_id = m.bundle_id) THEN 'no_trees'
      WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.bundle_id = m.bundle_id AND s.feature IS NOT NULL)
        THEN 'empty_scaler'
      WHEN EXISTS (SELECT 1 FROM f WHERE f.bundle_id = m.bundle_id
                     AND f.feature NOT IN ('komoditas', 'provinsi', 'month', 'week', 'day', 'day_of_week')
                     AND f.feature NOT IN (SELECT feature FROM s WHERE s.bundle_id = m.bundle_id
                                                                   AND feature IS NOT NULL))
        THEN 'unknown_feature'
      WHEN (SELECT count(DISTINCT field) FROM v WHERE v.bundle_id = m.bundle_id
              AND field IN ('komoditas', 'provinsi', 'price_level')) < 3
        THEN 'missing_vocabulary_field'
      WHEN NOT list_has_all(coalesce((SELECT list(code) FROM v WHERE v.bundle_id = m.bundle_id
                                        AND field = 'price_level'), []), m.class_ids)
        THEN 'class_without_label'
      WHEN EXISTS (SELECT 1 FROM t p WHERE p.bundle_id = m.bundle_id AND p.leaf IS NULL
                     AND (NOT EXISTS (SELECT 1 FROM t c WHERE c.bundle_id = p.bundle_id
                                        AND c.tree = p.tree AND c.node = p.left_node)
                          OR NOT EXISTS (SELECT 1 FROM t c WHERE c.bundle_id = p.bundle_id
                                           AND c.tree = p.tree AND c.node = p.right_node)))
        THEN 'missing_child_node'
      WHEN EXISTS (SELECT 1 FROM t WHERE t.bundle_id = m.bundle_id AND t.leaf IS NOT NULL
                     AND len(t.leaf) <> len(m.class_ids))
        THEN 'leaf_width_mismatch'
    END AS problem
  FROM m)
SELECT bundle_id, problem IS NULL AS ok, problem FROM checks"""


def probability_map_sql(bundle: str = "v2", run_date: str = "2024-03-15") -> str:
    """probability_map: label -> probability per valid request."""
    return _scored(bundle, run_date, None,
                   "SELECT request_id, MAP(list(label ORDER BY pos), list(p ORDER BY pos)) "
                   "AS probabilities FROM class_ranks GROUP BY request_id")


def request_template_sql(bundle: str = "v1", n: int = 20, run_date: str = "2024-03-15") -> str:
    """write_request_template for a bundle whose features are the 20 standard
    inputs in their usual order."""
    mean = lambda f: (f"(SELECT DISTINCT mean FROM bundle_scaler WHERE bundle_id = '{bundle}' "
                      f"AND feature = '{f}') AS {f}")
    numeric = ",\n  ".join(mean(f) for f in [
        "harga_lag_1", "harga_lag_7", "harga_lag_30", "kurs_usdidr", "kurs_myrusd",
        "kurs_sgdusd", "kurs_thbusd", "google_trend", "global_crude_oil",
        "global_natural_gas", "global_coal", "global_palm_oil", "global_sugar",
        "global_wheat"])
    d = f"DATE '{run_date}'"
    return f"""
SELECT 'beras medium' AS komoditas, 'dki jakarta' AS provinsi,
  month({d})::INTEGER AS month, weekofyear({d})::INTEGER AS week, day({d})::INTEGER AS day,
  (isodow({d}) - 1)::INTEGER AS day_of_week,
  {numeric}
FROM range({n})"""


def level_drift_sql(bundle: str = "v1", cutoff: str = "2023-12-31") -> str:
    """Monthly shares of predicted and realised levels after the cutoff."""
    return (render("price_history", cutoff=cutoff)
            + render("history_scores", bundle=bundle,
                     row_filter=f"l.tanggal > DATE '{cutoff}' AND l.price_level IS NOT NULL")
            + render("tree_walk", bundle=bundle) + """
SELECT s.komoditas, date_trunc('month', s.tanggal)::DATE AS month, x.level,
  count(*)::BIGINT AS price_days,
  avg((s.prediksi = x.level)::INT) AS predicted_share,
  avg((h.price_level = x.level)::INT) AS realised_share
FROM scored s JOIN hrows h USING (request_id),
  (VALUES ('Rendah'), ('Sedang'), ('Tinggi')) x(level)
GROUP BY ALL""")


def followed_up_predictions_sql(bundle: str = "v1", run_date: str = "2024-03-15") -> str:
    """Each scored request with the realised level of its day."""
    return f"""
SELECT s.request_id, r.mode, s.komoditas, s.provinsi, s.tanggal, s.prediksi, l.price_level,
  s.prediksi = l.price_level AS correct
FROM ({scored_requests_sql(bundle, run_date)}) s
JOIN (SELECT DISTINCT request_id, mode FROM score_requests) r USING (request_id)
LEFT JOIN ({PRICE_LEVELS_SQL}) l
  ON l.komoditas = s.komoditas AND l.provinsi = s.provinsi AND l.tanggal = s.tanggal"""


def early_warnings_sql(bundle: str = "v1") -> str:
    """Uploaded lines scored by the early-warning rule on yesterday's price."""
    return f"""
WITH odds AS (
  SELECT upload_id, line_no, exp(-coalesce(harga_lag_1, 0)) AS low, exp(coalesce(harga_lag_1, 0)) AS high
  FROM ({upload_features_sql(bundle)}))
SELECT upload_id, line_no,
  CASE WHEN high / (low + 1 + high) >= 0.25 THEN 'Tinggi' WHEN low >= 1 THEN 'Rendah' ELSE 'Sedang' END
    AS prediksi,
  low / (low + 1 + high) AS proba_Rendah, 1 / (low + 1 + high) AS proba_Sedang,
  high / (low + 1 + high) AS proba_Tinggi
FROM odds"""
