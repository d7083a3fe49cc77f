-- Children a step emitted that the next step never took as input.
WITH ev AS (SELECT DISTINCT * FROM flow_events),
produced AS (
  SELECT record_id, processor AS produced_by,
         CASE WHEN processor = 'SplitPdf' THEN 'ConvertTiff' ELSE 'RecognizeText' END AS expected_step,
         filename, event_time,
         row_number() OVER (PARTITION BY record_id, processor ORDER BY event_time, filename) AS rn
  FROM ev WHERE (processor = 'SplitPdf' AND route = 'files') OR (processor = 'ConvertTiff' AND route = 'success'))
SELECT p.record_id, p.produced_by, p.expected_step, p.filename, p.event_time AS produced_at
FROM produced p
WHERE p.rn = 1 AND NOT EXISTS (
  SELECT 1 FROM ev e WHERE e.record_id = p.record_id AND e.processor = p.expected_step AND e.route IN ('original', 'failure'))
