-- Outcome and children of every (processor, input record) of the event log.
WITH ev AS (SELECT DISTINCT * FROM flow_events),
inputs AS (
  SELECT * FROM ev
  WHERE route IN ('original', 'failure')
     OR (route = 'success' AND processor IN ('FetchFile', 'ExtractPdfAttributes', 'LogAttributes'))),
flags AS (
  SELECT processor, record_id, bool_or(route = 'failure') AS failed, bool_or(route <> 'failure') AS passed
  FROM inputs GROUP BY 1, 2),
latest AS (
  SELECT processor, record_id, error,
         row_number() OVER (PARTITION BY processor, record_id ORDER BY event_time DESC, event_id) AS rn
  FROM inputs WHERE route = 'failure'),
children AS (
  SELECT processor, parent_record_id AS record_id, count(DISTINCT record_id) AS children
  FROM ev WHERE route IN ('files', 'ocr', 'success') AND parent_record_id IS NOT NULL GROUP BY 1, 2)
SELECT f.processor, f.record_id,
       CASE WHEN failed AND passed THEN 'conflict' WHEN failed THEN 'failure' ELSE 'success' END AS outcome,
       coalesce(c.children, 0) AS children,
       (failed AND NOT passed AND coalesce(c.children, 0) > 0) AS failed_with_children,
       l.error
FROM flags f
LEFT JOIN children c USING (processor, record_id)
LEFT JOIN latest l ON l.processor = f.processor AND l.record_id = f.record_id AND l.rn = 1
