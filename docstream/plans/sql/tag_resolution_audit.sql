-- Why the regex mode did or did not take the language from each queued name.
WITH t AS (SELECT lower(nullif(regexp_extract(filename, '.*[-|_](\w{2,3})[-|_]\d{5}\.\w{3,4}', 1), '')) AS tag FROM ocr_queue),
m AS (
  SELECT tag, CASE WHEN length(tag) = 2 THEN (SELECT min(iso3) FROM language_codes c WHERE lower(c.iso1) = t.tag) ELSE tag END AS code
  FROM t),
s AS (
  SELECT tag, code,
    CASE WHEN tag IS NULL THEN 'no_tag' WHEN code IS NULL THEN 'unmapped'
         WHEN code NOT IN (SELECT iso3 FROM language_codes WHERE supported) THEN 'unsupported' ELSE 'used' END AS status
  FROM m)
SELECT status, tag, CASE WHEN status IN ('used', 'unsupported') THEN code END AS code, count(*) AS records
FROM s GROUP BY ALL
