-- The language tag before the five-digit page number of each queued file name.
SELECT record_id, filename, nullif(regexp_extract(filename, '.*[-|_](\w{2,3})[-|_]\d{5}\.\w{3,4}', 1), '') AS tag
FROM ocr_queue
