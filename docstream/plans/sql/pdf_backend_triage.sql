-- Kind of each path's latest PDF from its bytes (patterns matched on byte boundaries of the hex text).
WITH l AS (
  SELECT path, arg_max(content, modification_time) AS content
  FROM inbox_files
  WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.pdf' OR strpos(regexp_extract(path, '([^/]*)$', 1), '.') = 0
  GROUP BY path),
h AS (SELECT path, octet_length(content) AS n, hex(content) AS x FROM l),
k AS (
  SELECT path,
    CASE WHEN n = 0 THEN 'empty'
         WHEN NOT starts_with(x, '255044462D') THEN 'not_pdf'
         WHEN regexp_matches(x, '^(?:..)*?2F456E6372797074') THEN 'encrypted'
         WHEN regexp_matches(x, '^(?:..)*?2F4F626A53746D') OR regexp_matches(x, '^(?:..)*?2F5852656653746D') THEN 'object_streams'
         WHEN regexp_matches(x, '^(?:..)*?2525454F46(?:..)*?2525454F46') THEN 'revised'
         WHEN NOT regexp_matches(x, '^(?:..)*?737461727478726566') OR NOT regexp_matches(x, '^(?:..)*?2525454F46') THEN 'damaged'
         ELSE 'plain' END AS kind
  FROM h)
SELECT path, kind, kind IN ('encrypted', 'object_streams', 'revised') AS needs_backend FROM k
