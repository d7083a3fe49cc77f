-- The ten most frequent grams of each length in each shipped profile.
WITH e AS (SELECT name AS lang, unnest(map_entries(freq)) AS kv FROM lang_profiles),
r AS (SELECT lang, CAST(length(kv.key) AS INTEGER) AS n, kv.key AS gram, kv.value AS count,
             row_number() OVER (PARTITION BY lang, length(kv.key) ORDER BY kv.value DESC, kv.key) AS rank FROM e)
SELECT lang, n, CAST(rank AS INTEGER) AS rank, gram, count FROM r WHERE rank <= 10
