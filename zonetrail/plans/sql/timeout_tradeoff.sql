WITH tries AS (
    SELECT DISTINCT response_id, elapsed_ms, rcode IN ('NOERROR', 'NXDOMAIN') AS conclusive
    FROM responses
    WHERE elapsed_ms IS NOT NULL
)
SELECT timeout_ms,
       count(*) FILTER (conclusive AND elapsed_ms <= timeout_ms) AS n_kept,
       count(*) FILTER (conclusive AND elapsed_ms > timeout_ms) AS n_lost,
       n_kept / nullif(n_kept + n_lost, 0) AS completeness,
       coalesce(sum(least(elapsed_ms, timeout_ms)) FILTER (elapsed_ms IS NOT NULL), 0)::BIGINT AS total_wait_ms
FROM (VALUES (250), (500), (1000), (2000), (5000)) timeouts (timeout_ms)
LEFT JOIN tries ON true
GROUP BY timeout_ms
