SELECT seen.*, latest.ttl
FROM (
    SELECT domain_id, record_type, value, min(collected_at) AS first_seen, max(collected_at) AS last_seen,
           count(DISTINCT run_id) AS n_runs
    FROM dns_records
    GROUP BY ALL
) seen
JOIN {{current_state}} latest USING (domain_id, record_type, value)
