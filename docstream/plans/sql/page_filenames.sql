-- Page names from source names and page numbers.
WITH d AS (SELECT DISTINCT split_source.filename AS source_filename, page_no FROM page_texts),
t AS (SELECT chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' AS ws)
SELECT source_filename, page_no,
  CASE WHEN strpos(source_filename, '.') > 0
       THEN trim(regexp_extract(source_filename, '(?s)^(.*)\.([^.]*)$', 1), ws) ELSE trim(source_filename, ws) END
  || '_' || CASE WHEN page_no >= 0 AND page_no < 100000 THEN lpad(CAST(page_no AS VARCHAR), 5, '0') ELSE CAST(page_no AS VARCHAR) END
  || '.' || CASE WHEN strpos(source_filename, '.') > 0 THEN trim(regexp_extract(source_filename, '(?s)^(.*)\.([^.]*)$', 2), ws) ELSE 'pdf' END
  AS page_name
FROM d, t
