-- Consecutive recognitions of a page whose language pack differs.
WITH d AS (SELECT DISTINCT * FROM page_texts),
v AS (SELECT split_source.record_id AS source_record_id, page_no, record_id, ocr_language, recognized_at,
             lag(record_id) OVER w AS earlier_record_id, lag(ocr_language) OVER w AS earlier_language
      FROM d WINDOW w AS (PARTITION BY split_source.record_id, page_no ORDER BY recognized_at, record_id))
SELECT source_record_id, page_no, earlier_record_id, record_id AS later_record_id, earlier_language,
       ocr_language AS later_language, recognized_at AS changed_at
FROM v WHERE earlier_record_id IS NOT NULL AND earlier_language IS DISTINCT FROM ocr_language
