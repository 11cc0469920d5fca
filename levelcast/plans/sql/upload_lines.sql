-- Shared head of the upload oracles: each file's header, its data lines as
-- field lists aligned to the header (null tokens as NULL), per-file facts
-- and the verdict for bundle ${bundle}.
WITH RECURSIVE
lines AS (SELECT DISTINCT upload_id, line_no, line FROM upload_lines),
split AS (
  SELECT upload_id, line_no,
    list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN regexp_matches(f, '^".*"$') THEN replace(f[2:-2], '""', '"') ELSE f END) AS vals
  FROM lines),
hdr AS (
  SELECT upload_id, vals AS header,
    len(list_distinct(list_transform(vals, lambda h: lower(h)))) < len(vals) AS duplicate_header,
    CASE WHEN list_contains(vals, 'tanggal') THEN 'tanggal'
         WHEN list_contains(vals, 'Tanggal') THEN 'Tanggal'
         WHEN list_contains(vals, 'date') THEN 'date'
         WHEN list_contains(vals, 'Date') THEN 'Date' END AS date_column
  FROM split WHERE line_no = 0),
data AS (
  SELECT s.upload_id, s.line_no, h.header, h.date_column, h.duplicate_header,
    list_transform(range(1, len(h.header) + 1), lambda i:
      CASE WHEN s.vals[i] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                              '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None',
                              'n/a', 'nan', 'null')
           THEN NULL ELSE s.vals[i] END) AS vals
  FROM split s JOIN hdr h USING (upload_id)
  WHERE s.line_no > 0),
ok_lines AS (SELECT * FROM data WHERE NOT duplicate_header),
voc AS (SELECT DISTINCT field, value, code FROM bundle_vocab WHERE bundle_id = '${bundle}'),
sc AS (SELECT DISTINCT feature, mean, scale FROM bundle_scaler WHERE bundle_id = '${bundle}'),
bf AS (SELECT DISTINCT feature FROM bundle_features WHERE bundle_id = '${bundle}'),
cells AS (
  SELECT d.upload_id, d.line_no, f.feature,
    list_contains(d.header, f.feature) AS present,
    d.vals[list_position(d.header, f.feature)] AS raw,
    regexp_replace(d.vals[list_position(d.header, f.feature)],
      '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS trimmed
  FROM ok_lines d, (SELECT feature FROM sc UNION SELECT 'komoditas' UNION SELECT 'provinsi'
                    UNION SELECT 'month' UNION SELECT 'week' UNION SELECT 'day'
                    UNION SELECT 'day_of_week') f),
numbers AS (
  SELECT c.*,
    CASE WHEN regexp_matches(trimmed, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trimmed AS DOUBLE) END AS value,
    coalesce(regexp_matches(trimmed, '^(?i)[+-]?(inf|infinity)$'), false) AS is_infinite
  FROM cells c WHERE feature IN (SELECT feature FROM sc)),
names AS (
  SELECT c.upload_id, c.line_no, c.feature, c.trimmed,
    regexp_matches(c.trimmed, '^[+-]?[0-9]+$') AS is_int,
    v.code
  FROM cells c LEFT JOIN voc v ON v.field = c.feature AND v.value = lower(c.trimmed)
  WHERE c.feature IN ('komoditas', 'provinsi')),
name_facts AS (
  SELECT upload_id, feature, coalesce(bool_and(is_int), false) AS codes, bool_or(code IS NULL) AS any_unknown
  FROM names GROUP BY ALL),
file_facts AS (
  SELECT h.upload_id, h.duplicate_header, h.date_column,
    EXISTS (SELECT 1 FROM sc WHERE NOT list_contains(h.header, sc.feature))
      OR NOT list_has_all(h.header, ['komoditas', 'provinsi']) AS missing_column,
    EXISTS (SELECT 1 FROM bf WHERE bf.feature IN ('month', 'week', 'day', 'day_of_week')
                               AND NOT list_contains(h.header, bf.feature)) AS missing_calendar,
    coalesce((SELECT bool_or(NOT nf.codes AND nf.any_unknown) FROM name_facts nf
              WHERE nf.upload_id = h.upload_id), false) AS unknown_name,
    coalesce((SELECT bool_or(n.is_infinite) FROM numbers n WHERE n.upload_id = h.upload_id), false)
      AS infinite
  FROM hdr h),
verdicts AS (
  SELECT upload_id,
    CASE WHEN duplicate_header THEN 'duplicate_header'
         WHEN missing_column OR (date_column IS NULL AND missing_calendar) THEN 'missing_feature'
         WHEN unknown_name THEN 'unknown_category'
         WHEN infinite THEN 'infinite_number' END AS reason
  FROM file_facts),
accepted AS (
  SELECT d.*, nk.codes AS k_codes, np.codes AS p_codes
  FROM ok_lines d JOIN verdicts v USING (upload_id)
  LEFT JOIN name_facts nk ON nk.upload_id = d.upload_id AND nk.feature = 'komoditas'
  LEFT JOIN name_facts np ON np.upload_id = d.upload_id AND np.feature = 'provinsi'
  WHERE v.reason IS NULL),
feature_rows AS (
  SELECT a.upload_id, a.line_no,
    CASE WHEN coalesce(a.k_codes, true) THEN TRY_CAST(k.trimmed AS INTEGER) ELSE k.code END AS komoditas,
    CASE WHEN coalesce(a.p_codes, true) THEN TRY_CAST(p.trimmed AS INTEGER) ELSE p.code END AS provinsi,
    CASE WHEN a.date_column IS NOT NULL
         THEN CASE WHEN regexp_matches(a.vals[list_position(a.header, a.date_column)],
                                       '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
                   THEN TRY_CAST(a.vals[list_position(a.header, a.date_column)][1:10] AS DATE) END
    END AS d,
    a.date_column,
    TRY_CAST(cm.trimmed AS INTEGER) AS own_month, TRY_CAST(cw.trimmed AS INTEGER) AS own_week,
    TRY_CAST(cd.trimmed AS INTEGER) AS own_day, TRY_CAST(cx.trimmed AS INTEGER) AS own_dow
  FROM accepted a
  JOIN names k ON k.upload_id = a.upload_id AND k.line_no = a.line_no AND k.feature = 'komoditas'
  JOIN names p ON p.upload_id = a.upload_id AND p.line_no = a.line_no AND p.feature = 'provinsi'
  JOIN cells cm ON cm.upload_id = a.upload_id AND cm.line_no = a.line_no AND cm.feature = 'month'
  JOIN cells cw ON cw.upload_id = a.upload_id AND cw.line_no = a.line_no AND cw.feature = 'week'
  JOIN cells cd ON cd.upload_id = a.upload_id AND cd.line_no = a.line_no AND cd.feature = 'day'
  JOIN cells cx ON cx.upload_id = a.upload_id AND cx.line_no = a.line_no AND cx.feature = 'day_of_week'),
calendar AS (
  SELECT upload_id, line_no, komoditas, provinsi,
    CASE WHEN date_column IS NOT NULL THEN month(d)::INTEGER ELSE own_month END AS month,
    CASE WHEN date_column IS NOT NULL THEN weekofyear(d)::INTEGER ELSE own_week END AS week,
    CASE WHEN date_column IS NOT NULL THEN day(d)::INTEGER ELSE own_day END AS day,
    CASE WHEN date_column IS NOT NULL THEN (isodow(d) - 1)::INTEGER ELSE own_dow END AS day_of_week
  FROM feature_rows),
zs AS (
  SELECT n.upload_id, n.line_no, n.feature, (n.value - s.mean) / s.scale AS z
  FROM numbers n JOIN sc s USING (feature)
  WHERE (n.upload_id, n.line_no) IN (SELECT upload_id, line_no FROM accepted)),
