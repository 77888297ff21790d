WITH credited AS (
    SELECT min(run_id) AS run_id
    FROM domains d JOIN resolution_log ON domain_id = d.id
    GROUP BY d.id
)
SELECT s.run_id, finished_at IS NOT NULL AS finished,
       (SELECT count(*) FROM credited c WHERE c.run_id = s.run_id) AS new_domains,
       n_lookups, total_records, total_errors
FROM {{run_summary}} s
JOIN runs ON runs.id = s.run_id
