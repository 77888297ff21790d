WITH checks AS (
    SELECT run_id, status = 'ok' AS ready, lag(status = 'ok') OVER (PARTITION BY domain_id ORDER BY run_id) AS was_ready
    FROM resolution_log
    WHERE record_type = 'AAAA' AND status IN ('ok', 'noanswer', 'nxdomain')
)
SELECT runs.id AS run_id, count(ready) AS n_checked, count(*) FILTER (ready) AS n_ready,
       n_ready / nullif(n_checked, 0) AS ready_share,
       count(*) FILTER (ready AND NOT was_ready) AS n_gained, count(*) FILTER (was_ready AND NOT ready) AS n_lost
FROM runs
LEFT JOIN checks ON checks.run_id = runs.id
GROUP BY runs.id
