-- The shipped profiles as one row per (language, gram).
WITH e AS (SELECT name AS lang, n_words, unnest(map_entries(freq)) AS kv FROM lang_profiles)
SELECT lang, kv.key AS gram, CAST(length(kv.key) AS INTEGER) AS n, kv.value AS count,
       CASE WHEN length(kv.key) <= len(n_words) THEN n_words[length(kv.key)] END AS total
FROM e
