-- Cosine similarity of the gram counts of every two shipped profiles.
WITH e AS (SELECT name AS lang, unnest(map_entries(freq)) AS kv FROM lang_profiles),
g AS (SELECT lang, kv.key AS gram, CAST(kv.value AS DOUBLE) AS c FROM e),
norms AS (SELECT lang, sqrt(sum(c * c)) AS norm FROM g GROUP BY 1),
pairs AS (SELECT a.name AS lang_a, b.name AS lang_b FROM lang_profiles a JOIN lang_profiles b ON a.name < b.name),
dots AS (SELECT a.lang AS lang_a, b.lang AS lang_b, sum(a.c * b.c) AS dot FROM g a JOIN g b ON a.gram = b.gram AND a.lang < b.lang GROUP BY 1, 2)
SELECT p.lang_a, p.lang_b, coalesce(d.dot, 0) / (na.norm * nb.norm) AS cosine
FROM pairs p LEFT JOIN dots d USING (lang_a, lang_b)
JOIN norms na ON na.lang = p.lang_a JOIN norms nb ON nb.lang = p.lang_b
