WITH lookups AS (
    SELECT * FROM {{answered_lookups}}
), compared AS (
    SELECT *,
           last_value(if(conclusive, answers, NULL) IGNORE NULLS) OVER (
               series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS prev_answers
    FROM lookups
    WINDOW series AS (PARTITION BY domain_id, record_type ORDER BY resolved_at NULLS FIRST, run_id)
    QUALIFY lead(run_id) OVER series IS NULL
), reasons AS (
    SELECT p.name, p.record_type,
           CASE
               WHEN c.run_id IS NULL THEN 'new'
               WHEN NOT conclusive THEN 'failed'
               WHEN answers <> prev_answers THEN 'changed'
               WHEN resolved_at IS NULL
                   OR epoch_us(resolved_at) + coalesce(min_ttl, 3600)::BIGINT * 1000000
                       <= (SELECT epoch_us(max(resolved_at)) FROM resolution_log) THEN 'expired'
           END AS reason
    FROM {{expand_lookups}} p
    LEFT JOIN domains d ON d.name = p.name
    LEFT JOIN compared c ON c.domain_id = d.id AND c.record_type = p.record_type
)
SELECT * FROM reasons WHERE reason IS NOT NULL
