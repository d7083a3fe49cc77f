-- MIME type and preferred extension from the file name's extension.
WITH p AS (SELECT DISTINCT path FROM inbox_files),
n AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM p),
e AS (SELECT path, CASE WHEN strpos(name, '.') > 0
                        THEN lower(trim(regexp_extract(name, '^(.*)\.([^.]*)$', 2), chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29) || chr(30) || chr(31) || ' ')) END AS ext
      FROM n)
SELECT path, ext,
  CASE ext WHEN 'pdf' THEN 'application/pdf' WHEN 'tif' THEN 'image/tiff' WHEN 'tiff' THEN 'image/tiff'
           WHEN 'png' THEN 'image/png' WHEN 'txt' THEN 'text/plain'
           WHEN 'docx' THEN 'application/vnd.openxmlformats-officedocument.wordprocessingml.document' END AS mime_type,
  CASE ext WHEN 'pdf' THEN '.pdf' WHEN 'tif' THEN '.tiff' WHEN 'tiff' THEN '.tiff' WHEN 'png' THEN '.png'
           WHEN 'txt' THEN '.txt' WHEN 'docx' THEN '.docx' END AS mime_extension
FROM e
