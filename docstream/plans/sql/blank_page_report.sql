-- Current pages whose text is missing, blank or without letters.
WITH d AS (SELECT DISTINCT * FROM page_texts),
r AS (SELECT *, row_number() OVER (PARTITION BY split_source.record_id, page_no ORDER BY recognized_at DESC, record_id) AS rn FROM d),
c AS (
  SELECT split_source.record_id AS source_record_id, page_no, record_id, filename,
    CASE WHEN text IS NULL THEN 'null'
         WHEN regexp_matches(text, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$') THEN 'blank'
         WHEN NOT regexp_matches(text, '\p{L}') THEN 'no_letters' END AS reason
  FROM r WHERE rn = 1)
SELECT * FROM c WHERE reason IS NOT NULL
