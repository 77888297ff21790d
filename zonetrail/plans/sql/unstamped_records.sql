SELECT name, {{next_run_id}} AS run_id, record_type, answer.value AS value, answer.ttl AS ttl,
       resolved_at AS collected_at
FROM (SELECT *, unnest(records) AS answer FROM {{resolve_captured}})
