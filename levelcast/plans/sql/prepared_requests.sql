-- Distinct requests of bundle ${bundle} with defaults, normalised names,
-- codes, the date used, rejection flags and unscaled model inputs after the
-- mode rules (run date ${run_date}). Shared head of the request oracles.
WITH RECURSIVE
voc AS (SELECT DISTINCT field, value, code FROM bundle_vocab WHERE bundle_id = '${bundle}'),
sc AS (SELECT DISTINCT feature, mean, scale FROM bundle_scaler WHERE bundle_id = '${bundle}'),
dflt AS (
  SELECT
    coalesce((SELECT value FROM voc WHERE field = 'komoditas' AND value = 'beras medium'),
             (SELECT value FROM voc WHERE field = 'komoditas' ORDER BY code LIMIT 1)) AS dk,
    coalesce((SELECT value FROM voc WHERE field = 'provinsi' AND value = 'dki jakarta'),
             (SELECT value FROM voc WHERE field = 'provinsi' ORDER BY code LIMIT 1)) AS dp),
req AS (SELECT DISTINCT * FROM ${requests}),
norm AS (
  SELECT r.*,
    lower(regexp_replace(coalesce(r.komoditas, d.dk),
      '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS k_n,
    lower(regexp_replace(coalesce(r.provinsi, d.dp),
      '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS p_n,
    coalesce(r.tanggal, DATE '${run_date}') AS t_used
  FROM req r, dflt d),
coded AS (
  SELECT n.*, vk.code AS k_code, vp.code AS p_code,
    coalesce(n.harga_lag_1 < 0, false)
      OR (n.mode <> 'standard' AND (coalesce(n.harga_lag_7 < 0, false)
                                    OR coalesce(n.harga_lag_30 < 0, false))) AS negative
  FROM norm n
  LEFT JOIN voc vk ON vk.field = 'komoditas' AND vk.value = n.k_n
  LEFT JOIN voc vp ON vp.field = 'provinsi' AND vp.value = n.p_n),
m AS (SELECT feature, mean FROM sc),
lag1 AS (
  SELECT c.*, coalesce(c.harga_lag_1, (SELECT mean FROM m WHERE feature = 'harga_lag_1')) AS l1
  FROM coded c),
x AS (
  SELECT request_id, mode, k_n, p_n, t_used, k_code, p_code, negative,
    l1 AS harga_lag_1,
    CASE WHEN mode = 'standard' THEN greatest(0.0, l1 - 200.0)
         ELSE coalesce(harga_lag_7, (SELECT mean FROM m WHERE feature = 'harga_lag_7')) END AS harga_lag_7,
    CASE WHEN mode = 'standard' THEN greatest(0.0, l1 - 500.0)
         ELSE coalesce(harga_lag_30, (SELECT mean FROM m WHERE feature = 'harga_lag_30')) END AS harga_lag_30,
    CASE WHEN mode = 'standard' THEN NULL ELSE kurs_usdidr END AS kurs_usdidr,
    CASE WHEN mode = 'standard' THEN NULL ELSE kurs_myrusd END AS kurs_myrusd,
    CASE WHEN mode = 'standard' THEN NULL ELSE kurs_sgdusd END AS kurs_sgdusd,
    CASE WHEN mode = 'standard' THEN NULL ELSE kurs_thbusd END AS kurs_thbusd,
    CASE WHEN mode = 'standard' THEN NULL ELSE google_trend END AS google_trend,
    CASE WHEN mode = 'standard' THEN NULL ELSE global_crude_oil END AS global_crude_oil,
    CASE WHEN mode = 'standard' THEN NULL ELSE global_natural_gas END AS global_natural_gas,
    CASE WHEN mode = 'standard' THEN NULL ELSE global_coal END AS global_coal,
    CASE WHEN mode = 'standard' THEN NULL ELSE global_palm_oil END AS global_palm_oil,
    CASE WHEN mode = 'standard' THEN NULL ELSE global_sugar END AS global_sugar,
    CASE WHEN mode = 'standard' THEN NULL ELSE global_wheat END AS global_wheat
  FROM lag1
  WHERE ${mode_filter}),
long AS (
  SELECT * FROM x UNPIVOT INCLUDE NULLS (raw FOR feature IN (
    harga_lag_1, harga_lag_7, harga_lag_30, kurs_usdidr, kurs_myrusd, kurs_sgdusd,
    kurs_thbusd, google_trend, global_crude_oil, global_natural_gas, global_coal,
    global_palm_oil, global_sugar, global_wheat))),
filled AS (
  SELECT l.request_id, l.feature, coalesce(l.raw, s.mean) AS v, s.mean, s.scale
  FROM long l JOIN sc s ON s.feature = l.feature),
valid AS (
  SELECT * FROM x WHERE k_code IS NOT NULL AND p_code IS NOT NULL AND NOT negative),
inputs AS (
  SELECT request_id, feature, (v - mean) / scale AS z FROM filled
  WHERE request_id IN (SELECT request_id FROM valid)
  UNION ALL
  SELECT request_id, 'komoditas', k_code::DOUBLE FROM valid
  UNION ALL SELECT request_id, 'provinsi', p_code::DOUBLE FROM valid
  UNION ALL SELECT request_id, 'month', month(t_used)::DOUBLE FROM valid
  UNION ALL SELECT request_id, 'week', weekofyear(t_used)::DOUBLE FROM valid
  UNION ALL SELECT request_id, 'day', day(t_used)::DOUBLE FROM valid
  UNION ALL SELECT request_id, 'day_of_week', (isodow(t_used) - 1)::DOUBLE FROM valid),
