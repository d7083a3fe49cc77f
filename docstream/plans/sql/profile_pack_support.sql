-- Shipped profile languages with an installed recognition pack.
WITH m AS (SELECT name, CASE WHEN length(name) = 2 THEN (SELECT min(iso3) FROM language_codes c WHERE lower(c.iso1) = lower(p.name)) ELSE name END AS iso3
           FROM lang_profiles p)
SELECT name, iso3 FROM m WHERE iso3 IN (SELECT iso3 FROM language_codes WHERE supported)
