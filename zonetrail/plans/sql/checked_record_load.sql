WITH screened AS (
    SELECT *,
           CASE
               WHEN id IS NULL OR run_id IS NULL OR domain_id IS NULL OR record_type IS NULL OR value IS NULL
                   THEN 'missing_value'
               WHEN run_id NOT IN (SELECT id FROM runs) THEN 'unknown_run'
               WHEN domain_id NOT IN (SELECT id FROM domains) THEN 'unknown_domain'
           END AS fault
    FROM (SELECT *, count(*) AS n_copies FROM staged_records GROUP BY ALL)
)
SELECT s.* EXCLUDE (fault),
       CASE
           WHEN fault IS NOT NULL THEN fault
           WHEN r.run_id = s.run_id AND r.domain_id = s.domain_id AND r.record_type = s.record_type
               AND r.value = s.value AND r.ttl IS NOT DISTINCT FROM s.ttl
               AND r.collected_at IS NOT DISTINCT FROM s.collected_at THEN 'already_stored'
           WHEN r.id IS NOT NULL OR count(*) FILTER (fault IS NULL) OVER (PARTITION BY s.id) > 1 THEN 'id_conflict'
           ELSE 'loaded'
       END AS outcome
FROM screened s
LEFT JOIN dns_records r ON r.id = s.id
