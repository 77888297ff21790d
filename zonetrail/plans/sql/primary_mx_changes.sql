WITH primaries AS (
    SELECT name, run_id, rtrim(lower(split_part(value, ' ', 2)), '.') AS host
    FROM {{named_records}}
    WHERE record_type = 'MX' AND regexp_full_match(value, '[0-9]{1,5} [^ ]+')
    QUALIFY row_number() OVER (PARTITION BY name, run_id ORDER BY try_cast(split_part(value, ' ', 1) AS INT), host) = 1
)
SELECT name, lag(run_id) OVER by_run AS prev_run_id, run_id, lag(host) OVER by_run AS old_host, host AS new_host
FROM primaries
WINDOW by_run AS (PARTITION BY name ORDER BY run_id)
QUALIFY old_host <> new_host
