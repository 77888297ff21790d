WITH delivered AS (
    SELECT * FROM {{feed_results}}
    QUALIFY row_number() OVER (PARTITION BY name, record_type ORDER BY resolved_at DESC, result_id DESC) = 1
), facts AS (
    SELECT run_id AS source_run_id, domain_id, status FROM resolution_log
    UNION ALL
    SELECT run_id, domain_id, NULL FROM dns_records
), renumbered AS (
    SELECT 1 + row_number() OVER (ORDER BY id) AS run_id, id AS source_run_id, finished_at IS NOT NULL AS finished
    FROM runs
)
SELECT run_id, source_run_id, finished, name, count(status) AS n_lookups,
       count(*) FILTER (status NOT IN ('ok', 'noanswer')) AS n_errors, count(*) - count(status) AS n_records
FROM facts JOIN renumbered USING (source_run_id) JOIN domains ON domains.id = domain_id
GROUP BY ALL
UNION ALL
SELECT 1, NULL, true, name, count(*), count(*) FILTER (status NOT IN ('ok', 'noanswer')), sum(len(answers))::BIGINT
FROM delivered
GROUP BY name
