SELECT t.*, (SELECT count(*) FROM resolution_log l WHERE l.record_type = t.record_type) AS n_lookups
FROM {{configured_types}} t
