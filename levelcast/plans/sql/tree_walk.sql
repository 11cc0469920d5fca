-- Tree evaluation of bundle ${bundle} over inputs(request_id, feature, z) for
-- the rows of valid(request_id): each tree starts at node 0; a NULL input
-- takes the missing side, else left when z < threshold; leaf margins are
-- summed per class position and passed through softmax; labels follow
-- class_ids. Shared tail of the request oracles.
nodes AS (SELECT DISTINCT tree, node, feature, threshold, left_node, right_node, missing_left, leaf
          FROM bundle_trees WHERE bundle_id = '${bundle}'),
walk(request_id, tree, node) AS (
  SELECT v.request_id, t.tree, 0 FROM valid v, (SELECT DISTINCT tree FROM nodes) t
  UNION ALL
  SELECT w.request_id, w.tree,
    CASE WHEN i.z IS NULL THEN CASE WHEN n.missing_left THEN n.left_node ELSE n.right_node END
         WHEN i.z < n.threshold THEN n.left_node ELSE n.right_node END
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node AND n.leaf IS NULL
  LEFT JOIN inputs i ON i.request_id = w.request_id AND i.feature = n.feature),
margins AS (
  SELECT request_id, pos, sum(m) AS m FROM (
    SELECT w.request_id, generate_subscripts(n.leaf, 1) AS pos, unnest(n.leaf) AS m
    FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node AND n.leaf IS NOT NULL)
  GROUP BY ALL),
shifted AS (
  SELECT request_id, pos, exp(m - max(m) OVER (PARTITION BY request_id)) AS e FROM margins),
probs AS (
  SELECT request_id, pos, e / sum(e) OVER (PARTITION BY request_id) AS p FROM shifted),
classes AS (
  SELECT pos, cid AS class_id, v.value AS label
  FROM (SELECT generate_subscripts(class_ids, 1) AS pos, unnest(class_ids) AS cid
        FROM bundle_models WHERE bundle_id = '${bundle}') c
  JOIN (SELECT DISTINCT value, code FROM bundle_vocab
        WHERE bundle_id = '${bundle}' AND field = 'price_level') v ON v.code = c.cid),
class_ranks AS (
  SELECT p.request_id, p.pos, p.p, c.class_id, c.label,
    row_number() OVER (PARTITION BY p.request_id ORDER BY p.p DESC, p.pos) AS rnk
  FROM probs p JOIN classes c USING (pos)),
scored AS (
  SELECT v.request_id, v.t_used AS tanggal, v.k_n AS komoditas, v.p_n AS provinsi,
    max(l.label) FILTER (WHERE l.rnk = 1) AS prediksi,
    max(l.p) FILTER (WHERE l.label = 'Rendah') AS proba_Rendah,
    max(l.p) FILTER (WHERE l.label = 'Sedang') AS proba_Sedang,
    max(l.p) FILTER (WHERE l.label = 'Tinggi') AS proba_Tinggi
  FROM valid v JOIN class_ranks l USING (request_id)
  GROUP BY ALL)
