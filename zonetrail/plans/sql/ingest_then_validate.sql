WITH outcomes AS (SELECT name AS domain_id, * FROM {{resolve_captured}}),
     answers AS (SELECT domain_id, record_type, unnest([r.value FOR r IN records]) AS value FROM outcomes),
     registered AS (SELECT name AS domain_id FROM {{distinct_targets}})
SELECT * FROM {{report_sizes}}
