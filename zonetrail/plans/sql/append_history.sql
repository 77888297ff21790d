WITH kept AS (
    SELECT * FROM {{feed_results}}
    QUALIFY row_number() OVER (PARTITION BY name, record_type ORDER BY resolved_at DESC, result_id DESC) = 1
)
SELECT {{next_run_id}} AS run_id, name, domains.id AS known_id, record_type, status,
       answer.value AS value, answer.ttl AS ttl, resolved_at
FROM (SELECT *, unnest(if(len(answers) > 0, answers, [NULL])) AS answer FROM kept)
LEFT JOIN domains USING (name)
