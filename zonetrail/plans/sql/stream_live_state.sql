SELECT name, record_type, status, answer_values AS live_values, resolved_at
FROM {{feed_results}}
WHERE status IN ('ok', 'noanswer', 'nxdomain')
QUALIFY row_number() OVER (PARTITION BY name, record_type ORDER BY resolved_at DESC, result_id DESC) = 1
