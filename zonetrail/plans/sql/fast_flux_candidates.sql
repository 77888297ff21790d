SELECT name, avg(ttl) AS avg_ttl, count(DISTINCT value) AS n_addresses
FROM {{named_records}}
WHERE record_type IN ('A', 'AAAA')
GROUP BY name
HAVING avg_ttl <= 60 AND n_addresses >= 3
