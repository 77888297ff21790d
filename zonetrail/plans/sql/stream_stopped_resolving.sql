SELECT name, result_id, if(status = 'ok', 'recovered', 'stopped') AS event, resolved_at,
       lag(resolved_at) OVER in_order AS previous_at
FROM {{feed_results}}
WHERE status IN ('ok', 'nxdomain')
WINDOW in_order AS (PARTITION BY name ORDER BY resolved_at, result_id)
QUALIFY status <> lag(status) OVER in_order
