-- Sessions of each station's files, split where the gap exceeds ten minutes.
WITH d AS (SELECT DISTINCT path, modification_time, length, sha256(content) AS h FROM inbox_files),
s AS (SELECT regexp_extract(path, '^file:/data/scan/in/([^/]+)/', 1) AS station, modification_time, length FROM d),
g AS (
  SELECT *, lag(modification_time) OVER (PARTITION BY station ORDER BY modification_time) AS prev FROM s),
m AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(modification_time) - epoch_us(prev) > 600000000 THEN 1 ELSE 0 END AS starts
  FROM g),
n AS (SELECT *, sum(starts) OVER (PARTITION BY station ORDER BY modification_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM m)
SELECT station, min(modification_time) AS session_start, max(modification_time) AS session_end,
       count(*) AS files, sum(length) AS bytes
FROM n GROUP BY station, session
