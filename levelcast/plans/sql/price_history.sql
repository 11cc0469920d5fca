-- Shared head of the price-history oracles: valid distinct trades, daily
-- prices, calendar-day lags, latest indicator readings, indicators known on
-- each day (as-of join), tercile cuts up to ${cutoff} and labelled rows.
WITH RECURSIVE
t AS (SELECT DISTINCT trade_id, market_id, komoditas, provinsi, tanggal, quantity_kg, amount_idr
      FROM market_trades),
v AS (
  SELECT trade_id, market_id,
    lower(regexp_replace(komoditas,
      '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS komoditas,
    lower(regexp_replace(provinsi,
      '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS provinsi,
    tanggal, quantity_kg, amount_idr
  FROM t),
valid_trades AS (
  SELECT * FROM v
  WHERE komoditas <> '' AND provinsi <> '' AND tanggal IS NOT NULL
    AND quantity_kg > 0 AND amount_idr > 0 AND NOT isnan(quantity_kg) AND NOT isnan(amount_idr)),
daily AS (
  SELECT komoditas, provinsi, tanggal, sum(amount_idr) / sum(quantity_kg) AS harga,
         count(*)::BIGINT AS n_trades
  FROM valid_trades GROUP BY ALL),
lags AS (
  SELECT d.komoditas, d.provinsi, d.tanggal, d.harga,
    d1.harga AS harga_lag_1, d7.harga AS harga_lag_7, d30.harga AS harga_lag_30
  FROM daily d
  LEFT JOIN daily d1 ON d1.komoditas = d.komoditas AND d1.provinsi = d.provinsi
                    AND d1.tanggal = d.tanggal - INTERVAL 1 DAY
  LEFT JOIN daily d7 ON d7.komoditas = d.komoditas AND d7.provinsi = d.provinsi
                    AND d7.tanggal = d.tanggal - INTERVAL 7 DAY
  LEFT JOIN daily d30 ON d30.komoditas = d.komoditas AND d30.provinsi = d.provinsi
                     AND d30.tanggal = d.tanggal - INTERVAL 30 DAY),
ticks AS (
  SELECT DISTINCT tick_id,
    lower(regexp_replace(indicator,
      '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS indicator,
    observed_at, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, published_at
  FROM indicator_ticks),
ranked_ticks AS (
  SELECT *, row_number() OVER (PARTITION BY indicator, observed_at
                               ORDER BY published_at DESC, tick_id DESC) AS rn,
         count(*) OVER (PARTITION BY indicator, observed_at) AS revisions
  FROM ticks),
readings AS (
  SELECT indicator, observed_at, value, revisions::BIGINT AS revisions
  FROM ranked_ticks WHERE rn = 1),
known AS (SELECT * FROM readings WHERE value IS NOT NULL),
spine AS (
  SELECT d::DATE AS tanggal, i.indicator, d::DATE + INTERVAL 1 DAY AS day_end
  FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d),
       (VALUES ('kurs_usdidr'), ('kurs_myrusd'), ('kurs_sgdusd'), ('kurs_thbusd'),
               ('google_trend'), ('global_crude_oil'), ('global_natural_gas'),
               ('global_coal'), ('global_palm_oil'), ('global_sugar'),
               ('global_wheat')) i(indicator)),
asof_values AS (
  SELECT s.tanggal, s.indicator, k.value
  FROM spine s ASOF LEFT JOIN known k
    ON k.indicator = s.indicator AND s.day_end > k.observed_at),
daily_ind AS (
  SELECT tanggal,
    max(value) FILTER (WHERE indicator = 'kurs_usdidr') AS kurs_usdidr,
    max(value) FILTER (WHERE indicator = 'kurs_myrusd') AS kurs_myrusd,
    max(value) FILTER (WHERE indicator = 'kurs_sgdusd') AS kurs_sgdusd,
    max(value) FILTER (WHERE indicator = 'kurs_thbusd') AS kurs_thbusd,
    max(value) FILTER (WHERE indicator = 'google_trend') AS google_trend,
    max(value) FILTER (WHERE indicator = 'global_crude_oil') AS global_crude_oil,
    max(value) FILTER (WHERE indicator = 'global_natural_gas') AS global_natural_gas,
    max(value) FILTER (WHERE indicator = 'global_coal') AS global_coal,
    max(value) FILTER (WHERE indicator = 'global_palm_oil') AS global_palm_oil,
    max(value) FILTER (WHERE indicator = 'global_sugar') AS global_sugar,
    max(value) FILTER (WHERE indicator = 'global_wheat') AS global_wheat
  FROM asof_values GROUP BY tanggal),
attached AS (
  SELECT l.*, di.kurs_usdidr, di.kurs_myrusd, di.kurs_sgdusd, di.kurs_thbusd, di.google_trend,
    di.global_crude_oil, di.global_natural_gas, di.global_coal, di.global_palm_oil,
    di.global_sugar, di.global_wheat
  FROM lags l LEFT JOIN daily_ind di USING (tanggal)),
cuts AS (
  SELECT komoditas, count(*)::BIGINT AS n,
    quantile_cont(harga, 1.0 / 3.0) AS q1, quantile_cont(harga, 2.0 / 3.0) AS q2
  FROM daily WHERE tanggal <= DATE '${cutoff}' GROUP BY komoditas),
labelled AS (
  SELECT a.*,
    CASE WHEN c.q1 IS NULL THEN NULL WHEN a.harga <= c.q1 THEN 'Rendah'
         WHEN a.harga <= c.q2 THEN 'Sedang' ELSE 'Tinggi' END AS price_level
  FROM attached a LEFT JOIN cuts c USING (komoditas)),
training AS (
  SELECT komoditas, provinsi, tanggal,
    month(tanggal)::INTEGER AS month, weekofyear(tanggal)::INTEGER AS week,
    day(tanggal)::INTEGER AS day, (isodow(tanggal) - 1)::INTEGER AS day_of_week,
    harga_lag_1, harga_lag_7, harga_lag_30, kurs_usdidr, kurs_myrusd, kurs_sgdusd, kurs_thbusd,
    google_trend, global_crude_oil, global_natural_gas, global_coal, global_palm_oil,
    global_sugar, global_wheat, price_level
  FROM labelled
  WHERE tanggal <= DATE '${cutoff}'
    AND harga_lag_1 IS NOT NULL AND harga_lag_7 IS NOT NULL AND harga_lag_30 IS NOT NULL
    AND kurs_usdidr IS NOT NULL AND kurs_myrusd IS NOT NULL AND kurs_sgdusd IS NOT NULL
    AND kurs_thbusd IS NOT NULL AND google_trend IS NOT NULL AND global_crude_oil IS NOT NULL
    AND global_natural_gas IS NOT NULL AND global_coal IS NOT NULL
    AND global_palm_oil IS NOT NULL AND global_sugar IS NOT NULL AND global_wheat IS NOT NULL),
