-- Every failed (processor, record) with its latest error and originating inbox file.
WITH RECURSIVE ev AS (SELECT DISTINCT * FROM flow_events),
nodes AS (SELECT record_id, min(parent_record_id) AS p FROM ev GROUP BY 1),
parents AS (
  SELECT n.record_id, CASE WHEN k.record_id IS NOT NULL THEN n.p END AS parent
  FROM nodes n LEFT JOIN nodes k ON n.p = k.record_id),
starts AS (SELECT DISTINCT record_id FROM ev WHERE route = 'failure'),
walk(start, cur, depth, path, done) AS (
  SELECT record_id, record_id, 0, [record_id], false FROM starts
  UNION ALL
  SELECT w.start, p.parent, w.depth + 1, list_append(w.path, p.parent), list_contains(w.path, p.parent)
  FROM walk w JOIN parents p ON p.record_id = w.cur
  WHERE NOT w.done AND p.parent IS NOT NULL),
root_of AS (SELECT start AS record_id, arg_max(cur, depth) AS root FROM walk GROUP BY 1),
fetched AS (
  SELECT record_id, filename, row_number() OVER (PARTITION BY record_id ORDER BY event_time, event_id) AS rn
  FROM ev WHERE processor = 'FetchFile'),
latest AS (
  SELECT processor, record_id, filename, error, event_time,
         row_number() OVER (PARTITION BY processor, record_id ORDER BY event_time DESC, event_id) AS rn
  FROM ev WHERE route = 'failure')
SELECT l.processor, l.record_id, l.filename, l.error, l.event_time AS failed_at, o.root AS root_record_id,
       x.filename AS root_filename
FROM latest l JOIN root_of o ON o.record_id = l.record_id
LEFT JOIN fetched x ON x.record_id = o.root AND x.rn = 1
WHERE l.rn = 1
