WITH steps AS (
    SELECT *, lag(answer_values) OVER (PARTITION BY name, record_type ORDER BY resolved_at, result_id) AS prev_values
    FROM {{feed_results}}
    WHERE status IN ('ok', 'noanswer', 'nxdomain')
)
SELECT name, record_type, result_id, resolved_at, value, if(value IN answer_values, 'added', 'removed') AS change
FROM (SELECT *, unnest(answer_values || prev_values) AS value FROM steps WHERE prev_values IS NOT NULL)
WHERE (value IN answer_values) <> (value IN prev_values)
