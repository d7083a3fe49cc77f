-- Inputs and failures per processor in one-hour windows starting every fifteen minutes.
WITH ev AS (SELECT DISTINCT * FROM flow_events),
inputs AS (
  SELECT * FROM ev
  WHERE route IN ('original', 'failure')
     OR (route = 'success' AND processor IN ('FetchFile', 'ExtractPdfAttributes', 'LogAttributes'))),
placed AS (
  SELECT i.*, (epoch_us(event_time) // 900000000 - k) * 900000000 AS start_us
  FROM inputs i, range(0, 4) AS r(k))
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 3600000000) AS window_end, processor,
       count(DISTINCT event_id) AS inputs, count(DISTINCT event_id) FILTER (WHERE route = 'failure') AS failures
FROM placed GROUP BY start_us, processor
