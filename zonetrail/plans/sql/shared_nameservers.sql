SELECT value AS nameserver, count(DISTINCT domain_id) AS domain_count, list(name ORDER BY name) AS domains
FROM {{named_records}}
WHERE record_type = 'NS'
GROUP BY ALL
HAVING domain_count > 1
