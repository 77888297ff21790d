SELECT name, round(avg(ttl)) AS avg_ttl, min(ttl) AS min_ttl, max(ttl) AS max_ttl
FROM {{named_records}}
GROUP BY ALL
