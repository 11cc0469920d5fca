-- Scores of labelled history rows whose names bundle ${bundle} knows, without
-- imputation (continues price_history.sql; the tree walk follows).
hvoc AS (SELECT DISTINCT field, value, code FROM bundle_vocab WHERE bundle_id = '${bundle}'),
hsc AS (SELECT DISTINCT feature, mean, scale FROM bundle_scaler WHERE bundle_id = '${bundle}'),
hrows AS (
  SELECT l.*, l.komoditas || '|' || l.provinsi || '|' || CAST(l.tanggal AS VARCHAR) AS request_id,
    vk.code AS k_code, vp.code AS p_code,
    l.tanggal AS t_used, l.komoditas AS k_n, l.provinsi AS p_n
  FROM labelled l
  JOIN hvoc vk ON vk.field = 'komoditas' AND vk.value = l.komoditas
  JOIN hvoc vp ON vp.field = 'provinsi' AND vp.value = l.provinsi
  WHERE ${row_filter}),
valid AS (SELECT * FROM hrows),
hlong AS (
  SELECT * FROM (SELECT request_id, harga_lag_1, harga_lag_7, harga_lag_30, kurs_usdidr,
                        kurs_myrusd, kurs_sgdusd, kurs_thbusd, google_trend, global_crude_oil,
                        global_natural_gas, global_coal, global_palm_oil, global_sugar,
                        global_wheat FROM hrows)
  UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (request_id))))),
inputs AS (
  SELECT h.request_id, h.feature, (h.raw - s.mean) / s.scale AS z
  FROM hlong h JOIN hsc s USING (feature)
  UNION ALL SELECT request_id, 'komoditas', k_code::DOUBLE FROM valid
  UNION ALL SELECT request_id, 'provinsi', p_code::DOUBLE FROM valid
  UNION ALL SELECT request_id, 'month', month(t_used)::DOUBLE FROM valid
  UNION ALL SELECT request_id, 'week', weekofyear(t_used)::DOUBLE FROM valid
  UNION ALL SELECT request_id, 'day', day(t_used)::DOUBLE FROM valid
  UNION ALL SELECT request_id, 'day_of_week', (isodow(t_used) - 1)::DOUBLE FROM valid),
