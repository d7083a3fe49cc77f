-- Recognised records and characters per UTC day and language, each record once.
WITH d AS (SELECT DISTINCT record_id, recognized_at, ocr_language, text FROM page_texts)
SELECT CAST(recognized_at AS DATE) AS day, ocr_language, count(*) AS records,
       CAST(sum(coalesce(length(text), 0)) AS BIGINT) AS characters
FROM d GROUP BY 1, 2
