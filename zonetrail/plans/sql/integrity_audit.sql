WITH facts AS (
    SELECT 'dns_records' AS table_name, id, run_id, domain_id, record_type FROM dns_records
    UNION ALL SELECT 'staged_records', id, run_id, domain_id, record_type FROM staged_records
    UNION ALL SELECT 'resolution_log', id, run_id, domain_id, record_type FROM resolution_log
), fact_checks AS (
    SELECT t.table_name,
           count(f.table_name) - count(id) AS null_id,
           count(id) - count(DISTINCT id) AS unique_id,
           count(f.table_name) - count(run_id) AS null_run_id,
           count(f.table_name) - count(domain_id) AS null_domain_id,
           count(f.table_name) - count(record_type) AS null_record_type,
           count(run_id) FILTER (run_id NOT IN (SELECT id FROM runs)) AS orphan_run_id,
           count(domain_id) FILTER (domain_id NOT IN (SELECT id FROM domains)) AS orphan_domain_id
    FROM (VALUES ('dns_records'), ('staged_records'), ('resolution_log')) t (table_name)
    LEFT JOIN facts f ON f.table_name = t.table_name
    GROUP BY t.table_name
), ok_lookups AS (
    SELECT * FROM resolution_log WHERE status = 'ok'
)
SELECT * FROM fact_checks UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL SELECT 'runs', 'null_id', count(*) - count(id) FROM runs
UNION ALL SELECT 'runs', 'unique_id', count(id) - count(DISTINCT id) FROM runs
UNION ALL SELECT 'domains', 'null_id', count(*) - count(id) FROM domains
UNION ALL SELECT 'domains', 'unique_id', count(id) - count(DISTINCT id) FROM domains
UNION ALL SELECT 'domains', 'null_name', count(*) - count(name) FROM domains
UNION ALL SELECT 'domains', 'unique_name', count(name) - count(DISTINCT name) FROM domains
UNION ALL SELECT 'dns_records', 'null_value', count(*) - count(value) FROM dns_records
UNION ALL SELECT 'staged_records', 'null_value', count(*) - count(value) FROM staged_records
UNION ALL SELECT 'resolution_log', 'null_status', count(*) - count(status) FROM resolution_log
UNION ALL SELECT 'resolution_log', 'unknown_status', count(*) FROM resolution_log
          WHERE status NOT IN ('ok', 'noanswer', 'nxdomain', 'timeout', 'error')
UNION ALL SELECT 'resolution_log', 'ok_without_records', count(*)
          FROM ok_lookups ANTI JOIN dns_records USING (run_id, domain_id, record_type)
UNION ALL SELECT 'dns_records', 'records_without_ok', count(*)
          FROM dns_records ANTI JOIN ok_lookups USING (run_id, domain_id, record_type)
