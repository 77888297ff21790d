WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY name, record_type ORDER BY attempt, response_id) AS try_no,
           count(*) OVER (PARTITION BY name, record_type) AS n_tries
    FROM {{classified_tries}}
    WHERE attempt IN (1, 2) AND name IS NOT NULL AND record_type IS NOT NULL
)
SELECT *
FROM numbered
QUALIFY try_no = coalesce(min(try_no) FILTER (status = 'ok') OVER (PARTITION BY name, record_type), n_tries)
