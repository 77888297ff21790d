SELECT name, lag(run_id) OVER by_run AS last_ok_run_id, run_id AS stopped_run_id
FROM {{domain_availability}}
WINDOW by_run AS (PARTITION BY name ORDER BY run_id)
QUALIFY lag(is_up) OVER by_run AND NOT is_up
