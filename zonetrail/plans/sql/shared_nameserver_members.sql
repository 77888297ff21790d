SELECT value AS nameserver, name, count(*) OVER (PARTITION BY value) AS domain_count,
       count(DISTINCT run_id) AS n_runs, min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM {{named_records}}
WHERE record_type = 'NS'
GROUP BY value, name
QUALIFY domain_count > 1
