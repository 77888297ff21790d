SELECT name, {{next_run_id}} AS run_id, record_type, status, resolved_at
FROM {{resolve_captured}}
