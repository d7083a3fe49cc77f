-- The latest recognition of every document page and its number of versions.
WITH d AS (SELECT DISTINCT * FROM page_texts),
r AS (SELECT *, row_number() OVER (PARTITION BY split_source.record_id, page_no ORDER BY recognized_at DESC, record_id) AS rn,
             count(DISTINCT record_id) OVER (PARTITION BY split_source.record_id, page_no) AS versions FROM d)
SELECT split_source.record_id AS source_record_id, page_no, record_id, recognized_at, ocr_language, text, versions
FROM r WHERE rn = 1
