SELECT *, count(*) OVER (PARTITION BY resource) AS n_users
FROM (
    SELECT DISTINCT name, record_type, record_type || ' ' || value AS resource
    FROM {{named_records}}
    WHERE record_type IN ('A', 'AAAA', 'MX', 'NS')
)
