-- Events logged more than an hour after they happened, per processor and UTC day.
WITH ev AS (SELECT DISTINCT * FROM flow_events),
d AS (SELECT processor, CAST(event_time AS DATE) AS day, epoch_us(stored_at) - epoch_us(event_time) AS delay FROM ev)
SELECT processor, day, count(*) FILTER (WHERE delay > 3600000000) AS late_events, count(*) AS events,
       max(delay) FILTER (WHERE delay > 3600000000) / 1e6 AS max_delay_seconds
FROM d GROUP BY 1, 2 HAVING count(*) FILTER (WHERE delay > 3600000000) > 0
