SELECT run_id, name, record_type, status, value, ttl
FROM resolution_log
LEFT JOIN dns_records USING (run_id, domain_id, record_type)
JOIN domains ON domains.id = domain_id
WHERE run_id = {{latest_finished_run_id}}
