SELECT name, record_type, status, records, resolved_at
FROM {{deciding_tries}}
