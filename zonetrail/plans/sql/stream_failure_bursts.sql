WITH gaps AS (
    SELECT *, epoch_us(resolved_at) - epoch_us(lag(resolved_at) OVER (PARTITION BY name ORDER BY resolved_at)) AS gap_us
    FROM {{feed_results}}
    WHERE status NOT IN ('ok', 'noanswer')
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 30 * 60 * 1000000) OVER (PARTITION BY name ORDER BY resolved_at) AS burst
    FROM gaps
)
SELECT name, min(resolved_at) AS first_at, max(resolved_at) AS last_at, count(*) AS n_failures,
       count(*) FILTER (status = 'nxdomain') AS n_nxdomain
FROM numbered
GROUP BY name, burst
HAVING count(*) >= 3
