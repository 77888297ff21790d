SELECT coalesce(resolver, 'system') AS resolver, to_timestamp(floor(epoch(resolved_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_tries,
       count(*) FILTER (attempt > 1) AS n_retries,
       count(*) FILTER (rcode = 'TIMEOUT') AS n_timeouts,
       count(*) FILTER (rcode IS NULL OR rcode NOT IN ('NOERROR', 'NXDOMAIN', 'TIMEOUT')) AS n_errors,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(count(elapsed_ms) * 50 + 99) // 100] AS p50_ms,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(count(elapsed_ms) * 95 + 99) // 100] AS p95_ms
FROM (SELECT DISTINCT * FROM responses WHERE resolved_at IS NOT NULL)
GROUP BY 1, 2
