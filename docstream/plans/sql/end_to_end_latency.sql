-- Time from taking each inbox file to its last recognised page text.
WITH RECURSIVE ev AS (SELECT DISTINCT * FROM flow_events),
nodes AS (SELECT record_id, min(parent_record_id) AS p FROM ev GROUP BY 1),
parents AS (
  SELECT n.record_id, CASE WHEN k.record_id IS NOT NULL THEN n.p END AS parent
  FROM nodes n LEFT JOIN nodes k ON n.p = k.record_id),
walk(start, cur, depth, path, done) AS (
  SELECT record_id, record_id, 0, [record_id], false FROM nodes
  UNION ALL
  SELECT w.start, p.parent, w.depth + 1, list_append(w.path, p.parent), list_contains(w.path, p.parent)
  FROM walk w JOIN parents p ON p.record_id = w.cur
  WHERE NOT w.done AND p.parent IS NOT NULL),
root_of AS (SELECT start AS record_id, arg_max(cur, depth) AS root FROM walk GROUP BY 1),
started AS (SELECT record_id AS root, min(event_time) AS started_at FROM ev WHERE processor = 'FetchFile' GROUP BY 1),
texts AS (SELECT record_id, max(event_time) AS done_at FROM ev WHERE route = 'ocr' GROUP BY 1),
finished AS (
  SELECT o.root, max(t.done_at) AS finished_at, count(DISTINCT o.record_id) AS texts
  FROM root_of o JOIN texts t ON t.record_id = o.record_id WHERE o.record_id <> o.root GROUP BY 1)
SELECT s.root AS root_record_id, s.started_at, f.finished_at,
       (epoch_us(f.finished_at) - epoch_us(s.started_at)) / 1e6 AS latency_seconds, f.texts
FROM started s JOIN finished f ON f.root = s.root
