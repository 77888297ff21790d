SELECT DISTINCT domain_id, run_id, regexp_extract(rtrim(lower(value), '.'), '([^.]*\.)?[^.]*$') AS provider
FROM dns_records
WHERE record_type = 'NS'
