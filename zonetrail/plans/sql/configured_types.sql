SELECT record_type, (row_number() OVER (ORDER BY min(entry_no)) - 1)::INT AS type_position
FROM record_types
GROUP BY record_type
