SELECT *,
       row_number() OVER series AS position,
       lag(run_id) OVER series AS prev_run_id,
       lag(answers) OVER series AS prev_answers,
       lead(run_id) OVER series IS NULL AS is_last
FROM {{answered_lookups}}
WHERE conclusive
WINDOW series AS (PARTITION BY domain_id, record_type ORDER BY resolved_at NULLS FIRST, run_id)
