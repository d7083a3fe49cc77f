-- Records and bytes per regex-mode language and option set among records with valid options.
WITH a AS (
  SELECT record_id, filename, octet_length(content) AS bytes,
         attributes['tesseract.page.seg.mode'] AS seg, attributes['tesseract.engine.mode'] AS eng,
         coalesce(attributes['default.language'], 'eng') AS lang
  FROM ocr_queue),
o AS (
  SELECT *, CASE WHEN seg IS NULL THEN 3 WHEN regexp_matches(seg, '^[+-]?[0-9]+$') THEN TRY_CAST(seg AS INTEGER) END AS page_seg_mode,
    CASE WHEN eng IS NULL THEN 2 WHEN regexp_matches(eng, '^[+-]?[0-9]+$') THEN TRY_CAST(eng AS INTEGER) END AS engine_mode,
    lang IN (SELECT iso3 FROM language_codes WHERE supported) AS lang_ok,
    lower(nullif(regexp_extract(filename, '.*[-|_](\w{2,3})[-|_]\d{5}\.\w{3,4}', 1), '')) AS tag
  FROM a),
v AS (SELECT * FROM o WHERE page_seg_mode IS NOT NULL AND engine_mode IS NOT NULL AND lang_ok),
m AS (SELECT *, CASE WHEN length(tag) = 2 THEN (SELECT min(iso3) FROM language_codes c WHERE lower(c.iso1) = v.tag) ELSE tag END AS code FROM v)
SELECT CASE WHEN code IN (SELECT iso3 FROM language_codes WHERE supported) THEN code ELSE lang END AS ocr_language,
       page_seg_mode, engine_mode, count(*) AS records, sum(bytes) AS bytes
FROM m GROUP BY 1, 2, 3
