-- Stem and extension of each queued file name, trimmed of U+0000 to U+0020.
WITH t AS (SELECT chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' AS ws)
SELECT record_id, filename,
  CASE WHEN strpos(filename, '.') > 0 THEN trim(regexp_extract(filename, '(?s)^(.*)\.([^.]*)$', 1), ws) END AS stem,
  CASE WHEN strpos(filename, '.') > 0 THEN trim(regexp_extract(filename, '(?s)^(.*)\.([^.]*)$', 2), ws) END AS ext
FROM ocr_queue, t
