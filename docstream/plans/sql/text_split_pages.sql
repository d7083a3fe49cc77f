-- Text files split on form feeds into pages, plus one original (or failure) per distinct input.
WITH d AS (SELECT DISTINCT path, modification_time, content FROM inbox_files
           WHERE regexp_extract(path, '([^/]*)$', 1) LIKE '%.txt'),
t AS (SELECT path, modification_time, regexp_extract(path, '([^/]*)$', 1) AS name, TRY(decode(content)) AS text FROM d),
p AS (SELECT path, modification_time, name, text,
             CASE WHEN text = '' THEN []::VARCHAR[] ELSE string_split(text, chr(12)) END AS pieces FROM t),
ws AS (SELECT chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' AS c)
SELECT path, modification_time, 'files' AS route, CAST(i AS INTEGER) AS page_no, CAST(len(pieces) AS INTEGER) AS page_count,
       trim(regexp_extract(name, '(?s)^(.*)\.([^.]*)$', 1), ws.c) || '_' ||
         CASE WHEN i < 100000 THEN lpad(CAST(i AS VARCHAR), 5, '0') ELSE CAST(i AS VARCHAR) END || '.txt' AS filename,
       pieces[i] AS text
FROM p CROSS JOIN ws CROSS JOIN LATERAL range(1, len(pieces) + 1) AS r(i) WHERE p.text IS NOT NULL
UNION ALL
SELECT path, modification_time, CASE WHEN text IS NULL THEN 'failure' ELSE 'original' END, NULL, NULL, name, NULL FROM p
