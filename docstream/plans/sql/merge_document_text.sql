-- One text per source document from its current pages, joined by form feeds in page order.
WITH d AS (SELECT DISTINCT * FROM page_texts),
r AS (SELECT *, row_number() OVER (PARTITION BY split_source.record_id, page_no ORDER BY recognized_at DESC, record_id) AS rn FROM d),
c AS (SELECT split_source.record_id AS source_record_id, split_source.filename AS source_filename, page_no, page_count,
             coalesce(text, '') AS text FROM r WHERE rn = 1),
g AS (
  SELECT source_record_id, min(source_filename) AS source_filename, max(page_count) AS page_count,
         count(*) AS pages_present, string_agg(text, chr(12) ORDER BY page_no) AS text,
         list(page_no ORDER BY page_no) AS numbers
  FROM c GROUP BY 1)
SELECT source_record_id, source_filename, page_count, pages_present,
       coalesce(page_count >= 1 AND numbers = range(1, page_count + 1), false) AS complete,
       text, length(text) AS characters
FROM g
