-- Three-letter code and pack support of each page label.
WITH l AS (SELECT DISTINCT lang_label AS code FROM page_texts WHERE lang_label IS NOT NULL),
m AS (SELECT code, CASE WHEN length(code) = 2 THEN (SELECT min(iso3) FROM language_codes c WHERE lower(c.iso1) = lower(l.code)) ELSE code END AS iso3 FROM l)
SELECT code, iso3, coalesce(iso3 IN (SELECT iso3 FROM language_codes WHERE supported), false) AS supported FROM m
