-- Whether all pages of each queued source document are in the queue.
WITH q AS (
  SELECT attributes['file.source.split.uuid'] AS source_record_id,
         CASE WHEN regexp_matches(attributes['file.source.split.page.count'], '^[0-9]+$')
              THEN TRY_CAST(attributes['file.source.split.page.count'] AS INTEGER) END AS total,
         CASE WHEN regexp_matches(attributes['file.split.page.count'], '^[0-9]+$')
              THEN TRY_CAST(attributes['file.split.page.count'] AS INTEGER) END AS page
  FROM ocr_queue),
d AS (SELECT source_record_id, count(*) AS records, max(total) AS declared FROM q GROUP BY 1),
p AS (
  SELECT d.source_record_id, count(DISTINCT q.page) AS queued
  FROM d JOIN q ON q.source_record_id IS NOT DISTINCT FROM d.source_record_id
  WHERE q.page >= 1 AND (d.declared IS NULL OR q.page <= d.declared) GROUP BY 1)
SELECT d.source_record_id, d.records, d.declared, coalesce(p.queued, 0) AS queued,
       d.declared - coalesce(p.queued, 0) AS missing, coalesce(d.declared - coalesce(p.queued, 0) = 0, false) AS complete
FROM d LEFT JOIN p ON p.source_record_id IS NOT DISTINCT FROM d.source_record_id
