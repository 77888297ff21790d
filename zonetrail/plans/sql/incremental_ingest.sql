SELECT {{next_run_id}} AS run_id, name, record_type, reason, status, len(records) AS n_records
FROM {{incremental_lookups}} due
JOIN {{resolve_captured}} resolved USING (name, record_type)
