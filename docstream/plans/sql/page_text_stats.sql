-- Pages, blank pages, characters and words of current pages per recognition language.
WITH d AS (SELECT DISTINCT * FROM page_texts),
r AS (SELECT *, row_number() OVER (PARTITION BY split_source.record_id, page_no ORDER BY recognized_at DESC, record_id) AS rn FROM d),
c AS (SELECT ocr_language, text FROM r WHERE rn = 1)
SELECT ocr_language, count(*) AS pages,
       count(*) FILTER (WHERE text IS NULL OR regexp_matches(text, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_pages,
       CAST(sum(coalesce(length(text), 0)) AS BIGINT) AS characters,
       CAST(sum(coalesce(len(regexp_extract_all(text, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')), 0)) AS BIGINT) AS words
FROM c GROUP BY 1
