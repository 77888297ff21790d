SELECT name, run_id, bool_or(status = 'ok') AS is_up
FROM resolution_log
JOIN domains ON domains.id = domain_id
WHERE status IN ('ok', 'nxdomain')
GROUP BY ALL
