WITH deliveries AS (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS run_id FROM lookup_results GROUP BY batch_id
), kept AS (
    SELECT * FROM {{feed_results}}
    QUALIFY row_number() OVER (PARTITION BY batch_id, name, record_type ORDER BY resolved_at DESC, result_id DESC) = 1
)
SELECT run_id, name, record_type, status, answer.value AS value, answer.ttl AS ttl, resolved_at
FROM (SELECT *, unnest(if(len(answers) > 0, answers, [NULL])) AS answer FROM kept)
JOIN deliveries USING (batch_id)
