-- Pack support and detecting profile of every language code.
WITH m AS (SELECT name, CASE WHEN length(name) = 2 THEN (SELECT min(iso3) FROM language_codes c WHERE lower(c.iso1) = lower(p.name)) ELSE name END AS code
           FROM lang_profiles p),
f AS (SELECT code, min(name) AS profile FROM m GROUP BY 1)
SELECT c.iso3, c.iso1, c.supported, f.profile, (c.supported AND f.profile IS NOT NULL) AS detectable
FROM language_codes c LEFT JOIN f ON f.code = c.iso3
