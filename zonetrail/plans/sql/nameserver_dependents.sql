WITH links AS (
    SELECT name AS source, provider AS target
    FROM {{provider_use}} used
    JOIN domains ON domains.id = domain_id
    QUALIFY run_id = max(run_id) OVER (PARTITION BY domain_id)
)
SELECT target AS provider, count(*) FILTER (depth = 1) AS n_direct, count(*) AS n_total, max(depth) AS max_depth
FROM {{link_distances}}
WHERE source <> target
GROUP BY target
