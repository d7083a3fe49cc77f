-- Profiles trained on the labelled page texts.
WITH lab AS (SELECT DISTINCT record_id, lang_label, text FROM page_texts WHERE lang_label IS NOT NULL AND text IS NOT NULL),
tw AS (SELECT lang_label AS lang, ' ' || unnest(regexp_extract_all(text, '\p{L}+')) || ' ' AS p FROM lab),
tg AS (SELECT lang, substr(p, i, n) AS gram
       FROM tw CROSS JOIN range(1, 4) AS r1(n) CROSS JOIN LATERAL range(1, length(p) - n + 2) AS r2(i)),
tc AS (SELECT lang, gram, count(*) AS count FROM tg WHERE gram <> ' ' GROUP BY 1, 2 HAVING count(*) >= 2),
trained AS (SELECT lang, gram, CAST(length(gram) AS INTEGER) AS n, count,
                   CAST(sum(count) OVER (PARTITION BY lang, length(gram)) AS BIGINT) AS total FROM tc)
SELECT * FROM trained
