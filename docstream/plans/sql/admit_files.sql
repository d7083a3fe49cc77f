-- Admission with the default checks: only names starting with '.' are refused.
SELECT path, modification_time, length,
       regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[^\.].*$') AS admitted,
       CASE WHEN regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[^\.].*$') THEN NULL ELSE 'name' END AS reason
FROM inbox_files
