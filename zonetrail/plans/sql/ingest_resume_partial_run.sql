WITH unfinished AS (
    SELECT max(id) AS run_id FROM runs WHERE finished_at IS NULL HAVING count(*) > 0
), logged AS (
    SELECT name, record_type, status
    FROM resolution_log l JOIN unfinished USING (run_id) JOIN domains d ON d.id = l.domain_id
), held AS (
    SELECT name, record_type, count(*) AS n_held
    FROM dns_records r JOIN unfinished USING (run_id) JOIN domains d ON d.id = r.domain_id
    GROUP BY ALL
), lookups AS (
    SELECT *, 0 AS n_new, false AS resumed FROM logged
    UNION ALL
    SELECT name, record_type, status, len(records), true
    FROM {{resolve_captured}} planned ANTI JOIN logged USING (name, record_type)
)
SELECT run_id, name, record_type, status, coalesce(n_held, 0) + n_new AS n_records, resumed
FROM lookups LEFT JOIN held USING (name, record_type), unfinished
