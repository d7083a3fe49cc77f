-- Paths delivered more than once.
SELECT path, count(*) AS deliveries, count(DISTINCT (modification_time, sha256(content))) AS versions,
       min(modification_time) AS first_modified, max(modification_time) AS last_modified,
       count(DISTINCT length) AS lengths
FROM inbox_files GROUP BY path HAVING count(*) > 1
