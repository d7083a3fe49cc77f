-- The most probable candidate with an installed pack, per page text.
WITH prof_e AS (SELECT name AS lang, n_words, unnest(map_entries(freq)) AS kv FROM lang_profiles),
profiles AS (SELECT lang, kv.key AS gram, length(kv.key) AS n, kv.value AS count,
                    CASE WHEN length(kv.key) <= len(n_words) THEN n_words[length(kv.key)] END AS total FROM prof_e),
weights AS (SELECT gram, lang, CAST(round(1e6 * ln(1 + (count / total) / 5e-5)) AS BIGINT) AS weight
            FROM profiles WHERE total > 0),
texts AS (SELECT DISTINCT record_id, substr(text, 1, 10000) AS text FROM page_texts WHERE text IS NOT NULL),
words AS (SELECT record_id, ' ' || unnest(regexp_extract_all(text, '\p{L}+')) || ' ' AS p FROM texts),
grams AS (SELECT record_id, substr(p, i, n) AS gram
          FROM words CROSS JOIN range(1, 4) AS r1(n) CROSS JOIN LATERAL range(1, length(p) - n + 2) AS r2(i)),
matched AS (SELECT g.record_id, w.lang, sum(w.weight) AS score FROM grams g JOIN weights w ON w.gram = g.gram
           WHERE g.gram <> ' ' GROUP BY 1, 2),
scores AS (SELECT r.record_id, l.name AS lang, coalesce(m.score, 0) AS score
           FROM (SELECT DISTINCT record_id FROM matched) r CROSS JOIN (SELECT DISTINCT lang AS name FROM profiles) l
           LEFT JOIN matched m ON m.record_id = r.record_id AND m.lang = l.name),
tops AS (SELECT s.*, max(score) OVER (PARTITION BY record_id) AS top FROM scores s),
probs AS (
  SELECT t.*, exp((score - top) / 1e6) / sum(exp((score - top) / 1e6)) OVER (PARTITION BY record_id) AS prob
  FROM tops t),
candidates AS (
  SELECT record_id, lang, CAST(score AS BIGINT) AS score, prob,
         CAST(row_number() OVER (PARTITION BY record_id ORDER BY score DESC, lang) AS INTEGER) AS rank
  FROM probs WHERE prob > 0.1),
mapped AS (SELECT c.*, CASE WHEN length(c.lang) = 2 THEN (SELECT min(iso3) FROM language_codes x WHERE lower(x.iso1) = lower(c.lang)) ELSE c.lang END AS iso3 FROM candidates c),
best AS (SELECT record_id, arg_min(iso3, rank) FILTER (WHERE iso3 IN (SELECT iso3 FROM language_codes WHERE supported)) AS iso3
         FROM mapped GROUP BY 1)
SELECT record_id, iso3 FROM best
