-- Reads registered(domain_id), answers(domain_id, record_type, value) and outcomes(domain_id, status).
SELECT report, if(row_count > 0, 'ok', 'empty') AS state, row_count
FROM (
    SELECT 'record_count_by_type' AS report, count(DISTINCT record_type) AS row_count FROM answers
    UNION ALL
    SELECT 'records_per_domain', count(*) FROM registered
    UNION ALL
    SELECT 'ipv6_readiness', count(*) FROM registered
    UNION ALL
    SELECT 'ttl_by_domain', count(DISTINCT domain_id) FROM answers JOIN registered USING (domain_id)
    UNION ALL
    SELECT 'resolution_outcomes', count(DISTINCT (domain_id, status)) FROM outcomes JOIN registered USING (domain_id)
    UNION ALL
    SELECT 'shared_nameservers', count(*)
    FROM (
        SELECT value FROM answers JOIN registered USING (domain_id)
        WHERE record_type = 'NS'
        GROUP BY value
        HAVING count(DISTINCT domain_id) > 1
    )
)
