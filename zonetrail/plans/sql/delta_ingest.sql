WITH compared AS (
    SELECT fresh.name, fresh.record_type, fresh.status,
           list_sort(list_distinct([r.value FOR r IN records])) AS fresh_answers,
           CASE
               WHEN fresh.status IN ('timeout', 'error') THEN 'failed'
               WHEN baseline.run_id IS NULL THEN 'new'
               WHEN fresh_answers = baseline.answers THEN 'same'
               ELSE 'changed'
           END AS delta
    FROM {{collapse_retries}} fresh
    LEFT JOIN domains d ON d.name = fresh.name
    LEFT JOIN (SELECT * FROM {{conclusive_series}} WHERE is_last) baseline
        ON baseline.domain_id = d.id AND baseline.record_type = fresh.record_type
)
SELECT name, record_type, status, delta, if(delta IN ('new', 'changed'), fresh_answers, []) AS stored
FROM compared
