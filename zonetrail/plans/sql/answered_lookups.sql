SELECT l.id, domain_id, record_type, run_id, status, resolved_at,
       status IN ('ok', 'noanswer', 'nxdomain') AS conclusive,
       list_sort(list_distinct(list(value))) AS answers, min(ttl) AS min_ttl
FROM resolution_log l
LEFT JOIN dns_records r USING (run_id, domain_id, record_type)
GROUP BY ALL
