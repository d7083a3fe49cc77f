-- Files, bytes and empty files per station and UTC day, exact repeats once.
WITH d AS (SELECT DISTINCT path, modification_time, length, sha256(content) AS h FROM inbox_files)
SELECT regexp_extract(path, '^file:/data/scan/in/([^/]+)/', 1) AS station, CAST(modification_time AS DATE) AS day,
       count(*) AS files, sum(length) AS bytes, count(*) FILTER (WHERE length = 0) AS empty_files
FROM d GROUP BY 1, 2
