SELECT name, count(*) AS n_entries, count(DISTINCT domain) AS n_spellings
FROM {{normalize_domains}}
GROUP BY name
