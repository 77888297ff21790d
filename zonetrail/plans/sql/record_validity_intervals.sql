WITH series AS (
    SELECT * FROM {{conclusive_series}}
), starts AS (
    SELECT * FROM (SELECT *, unnest(answers) AS value FROM series)
    WHERE position = 1 OR NOT list_contains(prev_answers, value)
), spans AS (
    SELECT s.domain_id, s.record_type, s.value, s.run_id, s.resolved_at, s.position,
           min(later.position) FILTER (NOT list_contains(later.answers, s.value)) AS end_position,
           count(*) AS n_remaining
    FROM starts s
    JOIN series later
        ON later.domain_id = s.domain_id AND later.record_type = s.record_type AND later.position >= s.position
    GROUP BY ALL
)
SELECT s.domain_id, s.record_type, s.value, s.run_id AS first_run_id, s.resolved_at AS valid_from,
       e.resolved_at AS valid_to, coalesce(end_position - s.position, n_remaining) AS n_lookups,
       end_position IS NULL AS is_open
FROM spans s
LEFT JOIN series e ON e.domain_id = s.domain_id AND e.record_type = s.record_type AND e.position = s.end_position
