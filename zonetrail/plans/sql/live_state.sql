SELECT domain_id, record_type, value, ttl, run_id, resolved_at
FROM {{conclusive_series}} s
JOIN dns_records r USING (run_id, domain_id, record_type)
WHERE is_last
QUALIFY row_number() OVER (PARTITION BY domain_id, record_type, value ORDER BY r.id DESC) = 1
