WITH finished AS (
    SELECT list(id ORDER BY id DESC) AS ids FROM runs WHERE finished_at IS NOT NULL HAVING count(*) > 1
), lookups AS (
    SELECT * FROM {{answered_lookups}}
    QUALIFY id = max(id) OVER (PARTITION BY run_id, domain_id, record_type)
)
SELECT domain_id, record_type, o.status AS old_status, n.status AS new_status,
       CASE
           WHEN o.status IS NULL THEN 'only_new'
           WHEN n.status IS NULL THEN 'only_old'
           WHEN NOT (o.conclusive AND n.conclusive) THEN 'unknown'
           WHEN o.status <> n.status OR o.answers <> n.answers THEN 'changed'
           ELSE 'same'
       END AS verdict,
       if(verdict IN ('changed', 'same'), len(n.answers) - len(list_intersect(o.answers, n.answers)), NULL) AS n_added,
       if(verdict IN ('changed', 'same'), len(o.answers) - len(list_intersect(o.answers, n.answers)), NULL) AS n_removed
FROM (SELECT * FROM lookups WHERE run_id = (SELECT ids[2] FROM finished)) o
FULL JOIN (SELECT * FROM lookups WHERE run_id = (SELECT ids[1] FROM finished)) n USING (domain_id, record_type)
