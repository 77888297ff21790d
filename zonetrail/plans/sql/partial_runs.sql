SELECT r.id AS run_id, started_at, count(DISTINCT domain_id) AS n_domains, count(l.id) AS n_lookups,
       max(resolved_at) AS last_resolved_at
FROM runs r
LEFT JOIN resolution_log l ON l.run_id = r.id
WHERE finished_at IS NULL
GROUP BY r.id, started_at
