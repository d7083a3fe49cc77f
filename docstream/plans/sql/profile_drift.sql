-- Trained against shipped profiles, per language.
WITH lab AS (SELECT DISTINCT record_id, lang_label, text FROM page_texts WHERE lang_label IS NOT NULL AND text IS NOT NULL),
tw AS (SELECT lang_label AS lang, ' ' || unnest(regexp_extract_all(text, '\p{L}+')) || ' ' AS p FROM lab),
tg AS (SELECT lang, substr(p, i, n) AS gram
       FROM tw CROSS JOIN range(1, 4) AS r1(n) CROSS JOIN LATERAL range(1, length(p) - n + 2) AS r2(i)),
tc AS (SELECT lang, gram, count(*) AS count FROM tg WHERE gram <> ' ' GROUP BY 1, 2 HAVING count(*) >= 2),
trained AS (SELECT lang, gram, CAST(length(gram) AS INTEGER) AS n, count,
                   CAST(sum(count) OVER (PARTITION BY lang, length(gram)) AS BIGINT) AS total FROM tc),
prof_e AS (SELECT name AS lang, n_words, unnest(map_entries(freq)) AS kv FROM lang_profiles),
profiles AS (SELECT lang, kv.key AS gram, length(kv.key) AS n, kv.value AS count,
                    CASE WHEN length(kv.key) <= len(n_words) THEN n_words[length(kv.key)] END AS total FROM prof_e),
weights AS (SELECT gram, lang, CAST(round(1e6 * ln(1 + (count / total) / 5e-5)) AS BIGINT) AS weight
            FROM profiles WHERE total > 0),
both_langs AS (SELECT DISTINCT lang FROM trained WHERE lang IN (SELECT lang FROM profiles)),
nt AS (SELECT lang, sqrt(sum(CAST(count AS DOUBLE) ^ 2)) AS norm FROM trained GROUP BY 1),
ns AS (SELECT lang, sqrt(sum(CAST(count AS DOUBLE) ^ 2)) AS norm FROM profiles GROUP BY 1),
dot AS (SELECT t.lang, sum(CAST(t.count AS DOUBLE) * s.count) AS dot FROM trained t JOIN profiles s ON s.lang = t.lang AND s.gram = t.gram GROUP BY 1),
ov AS (SELECT coalesce(t.lang, s.lang) AS lang,
              count(*) FILTER (WHERE s.gram IS NULL) AS only_trained,
              count(*) FILTER (WHERE t.gram IS NULL) AS only_shipped,
              count(*) FILTER (WHERE t.gram IS NOT NULL AND s.gram IS NOT NULL) AS shared
       FROM trained t FULL JOIN profiles s ON s.lang = t.lang AND s.gram = t.gram GROUP BY 1)
SELECT b.lang, coalesce(d.dot, 0) / (nt.norm * ns.norm) AS cosine, ov.only_trained, ov.only_shipped, ov.shared
FROM both_langs b JOIN nt USING (lang) JOIN ns USING (lang) JOIN ov USING (lang) LEFT JOIN dot d USING (lang)
