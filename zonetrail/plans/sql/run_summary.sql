SELECT r.id AS run_id, count(DISTINCT domain_id) AS n_domains, count(DISTINCT record_type) AS n_record_types,
       count(l.id) AS n_lookups,
       (SELECT count(*) FROM dns_records a WHERE a.run_id = r.id) AS total_records,
       count(*) FILTER (status NOT IN ('ok', 'noanswer')) AS total_errors,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM runs r
LEFT JOIN resolution_log l ON l.run_id = r.id
GROUP BY r.id, started_at, finished_at
