SELECT DISTINCT result_id, batch_id, name, record_type, status, resolved_at,
       coalesce([r FOR r IN records IF r.value IS NOT NULL], []) AS answers,
       coalesce(list_sort(list_distinct([r.value FOR r IN records])), []) AS answer_values
FROM lookup_results
WHERE name IS NOT NULL AND record_type IS NOT NULL AND status IS NOT NULL AND resolved_at IS NOT NULL
