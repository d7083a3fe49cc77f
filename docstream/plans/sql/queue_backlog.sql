WITH queues(first_step, processor) AS (VALUES
    ('FetchFile', 'ExtractPdfAttributes'), ('ExtractPdfAttributes', 'LogAttributes'), ('ExtractPdfAttributes', 'SplitPdf'),
    ('SplitPdf', 'ConvertTiff'), ('ConvertTiff', 'RecognizeText')),
entries AS (
    SELECT q.processor, e.record_id, min(e.event_time) AS entered_at
    FROM flow_events e JOIN queues q ON e.processor = q.first_step
    WHERE e.route IN ('success', 'files') GROUP BY ALL),
exits AS (
    SELECT processor, record_id, min(event_time) AS left_at
    FROM flow_events WHERE route IN ('success', 'original', 'failure') GROUP BY ALL),
waits AS (
    SELECT processor, entered_at, left_at FROM entries LEFT JOIN exits USING (processor, record_id)
    WHERE left_at IS NULL OR left_at > entered_at),
moves AS (
    SELECT processor, entered_at AS moved_at, 1 AS step FROM waits
    UNION ALL SELECT processor, left_at, -1 FROM waits WHERE left_at IS NOT NULL),
changes AS (
    SELECT processor, moved_at, count(*) FILTER (step > 0) AS entered, count(*) FILTER (step < 0) AS gone, sum(step) AS step
    FROM moves GROUP BY ALL),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY processor ORDER BY moved_at) AS level FROM changes),
hours AS (
    SELECT *, date_trunc('hour', moved_at) AS hour, level - step AS before FROM levels)
SELECT processor, hour, CAST(sum(entered) AS BIGINT) AS entered, CAST(sum(gone) AS BIGINT) AS "left",
       CAST(arg_max(level, moved_at) AS BIGINT) AS waiting,
       CAST(greatest(max(level), coalesce(arg_min(CASE WHEN moved_at > hour THEN before ELSE 0 END, moved_at), 0)) AS BIGINT) AS peak,
       greatest(max(level), coalesce(arg_min(CASE WHEN moved_at > hour THEN before ELSE 0 END, moved_at), 0)) >= 10000 AS at_limit
FROM hours GROUP BY processor, hour
