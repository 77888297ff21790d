SELECT DISTINCT 'record_type' AS kind, record_type AS item
FROM record_types
WHERE record_type NOT IN (SELECT record_type FROM dns_records)
UNION ALL
SELECT 'domain', name
FROM domains
WHERE id NOT IN (SELECT domain_id FROM dns_records)
