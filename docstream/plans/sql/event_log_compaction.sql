-- The event log without repeats, with the UTC day of each event.
SELECT DISTINCT *, CAST(event_time AS DATE) AS event_day FROM flow_events
