SELECT name, record_type, type_position
FROM {{distinct_targets}} n, {{configured_types}} t
