WITH cells AS (
    SELECT 'runs' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM runs) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'domains', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM domains) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dns_records', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dns_records) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'resolution_log', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM resolution_log) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), layouts (table_name, names) AS (
    VALUES ('runs', ['id', 'started_at', 'finished_at']),
           ('domains', ['id', 'name', 'created_at']),
           ('dns_records', ['id', 'run_id', 'domain_id', 'record_type', 'value', 'ttl', 'collected_at']),
           ('resolution_log', ['id', 'run_id', 'domain_id', 'record_type', 'status', 'resolved_at'])
), declared AS (
    SELECT unnest(['filled', 'new']) AS store, *
    FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS ordinal FROM layouts)
), counted AS (
    SELECT 'filled' AS store, table_name, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_nulls,
           count(DISTINCT cell) AS n_distinct
    FROM cells
    GROUP BY table_name, column_name
)
SELECT store, table_name, column_name, ordinal,
       CASE
           WHEN column_name LIKE '%id' THEN 'bigint'
           WHEN column_name = 'ttl' THEN 'int'
           WHEN ends_with(column_name, '_at') THEN 'timestamp'
           ELSE 'string'
       END AS data_type,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_nulls, 0) AS n_nulls, coalesce(n_distinct, 0) AS n_distinct
FROM declared
LEFT JOIN counted USING (store, table_name, column_name)
