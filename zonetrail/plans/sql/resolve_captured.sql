SELECT name, record_type, coalesce(status, 'error') AS status, coalesce(records, []) AS records, resolved_at
FROM {{expand_lookups}} planned
LEFT JOIN {{collapse_retries}} decided USING (name, record_type)
