-- Every recognised text record followed up its parents to its root.
WITH RECURSIVE ev AS (SELECT DISTINCT * FROM flow_events),
nodes AS (SELECT record_id, min(parent_record_id) AS p FROM ev GROUP BY 1),
parents AS (
  SELECT n.record_id, CASE WHEN k.record_id IS NOT NULL THEN n.p END AS parent
  FROM nodes n LEFT JOIN nodes k ON n.p = k.record_id),
starts AS (SELECT DISTINCT record_id FROM ev WHERE route = 'ocr'),
walk(start, cur, depth, path, done) AS (
  SELECT record_id, record_id, 0, [record_id], false FROM starts
  UNION ALL
  SELECT w.start, p.parent, w.depth + 1, list_append(w.path, p.parent), list_contains(w.path, p.parent)
  FROM walk w JOIN parents p ON p.record_id = w.cur
  WHERE NOT w.done AND p.parent IS NOT NULL),
final AS (SELECT start AS record_id, arg_max(cur, depth) AS root_record_id, max(depth) AS depth FROM walk GROUP BY 1),
fetched AS (
  SELECT record_id, filename,
         row_number() OVER (PARTITION BY record_id ORDER BY event_time, event_id) AS rn
  FROM ev WHERE processor = 'FetchFile')
SELECT f.record_id, f.root_record_id, CAST(f.depth AS INTEGER) AS depth, x.filename AS root_filename
FROM final f LEFT JOIN fetched x ON x.record_id = f.root_record_id AND x.rn = 1
