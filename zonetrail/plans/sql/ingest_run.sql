SELECT {{next_run_id}} AS run_id, name, name NOT IN (SELECT name FROM domains) AS is_new, record_type, status,
       answer.value AS value, answer.ttl AS ttl
FROM (SELECT *, unnest(if(len(records) > 0, records, [NULL])) AS answer FROM {{resolve_captured}})
