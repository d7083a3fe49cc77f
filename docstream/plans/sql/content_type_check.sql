-- Queued records whose declared MIME type disagrees with their leading bytes.
WITH s AS (
  SELECT record_id, filename, mime_type AS declared,
    CASE WHEN starts_with(hex(content), '49492A00') OR starts_with(hex(content), '4D4D002A') THEN 'image/tiff'
         WHEN starts_with(hex(content), '255044462D') THEN 'application/pdf'
         WHEN starts_with(hex(content), '89504E470D0A1A0A') THEN 'image/png' END AS sniffed
  FROM ocr_queue)
SELECT * FROM s WHERE lower(declared) IS DISTINCT FROM lower(sniffed)
