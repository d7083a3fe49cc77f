-- Recognition options of each queued record; invalid values fail it.
WITH a AS (
  SELECT record_id, attributes['tesseract.page.seg.mode'] AS seg, attributes['tesseract.engine.mode'] AS eng,
         coalesce(attributes['default.language'], 'eng') AS lang,
         coalesce(attributes['tesseract.install.dir'], '/usr/share/tesseract-ocr/tessdata/') AS data_dir
  FROM ocr_queue),
o AS (
  SELECT record_id, data_dir, seg, eng, lang,
    CASE WHEN seg IS NULL THEN 3 WHEN regexp_matches(seg, '^[+-]?[0-9]+$') THEN TRY_CAST(seg AS INTEGER) END AS page_seg_mode,
    CASE WHEN eng IS NULL THEN 2 WHEN regexp_matches(eng, '^[+-]?[0-9]+$') THEN TRY_CAST(eng AS INTEGER) END AS engine_mode,
    CASE WHEN lang IN (SELECT iso3 FROM language_codes WHERE supported) THEN lang END AS default_language
  FROM a)
SELECT record_id, page_seg_mode, engine_mode, default_language, data_dir,
       CASE WHEN page_seg_mode IS NULL OR engine_mode IS NULL OR default_language IS NULL THEN 'failure' ELSE 'success' END AS route,
       nullif(concat_ws('; ',
         CASE WHEN page_seg_mode IS NULL THEN 'invalid tesseract.page.seg.mode: ''' || seg || '''' END,
         CASE WHEN engine_mode IS NULL THEN 'invalid tesseract.engine.mode: ''' || eng || '''' END,
         CASE WHEN default_language IS NULL THEN 'invalid default.language: ''' || lang || '''' END), '') AS error
FROM o
