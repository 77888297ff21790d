WITH registered AS (SELECT id AS domain_id FROM domains),
     answers AS (SELECT * FROM dns_records),
     outcomes AS (SELECT * FROM resolution_log)
SELECT * FROM {{report_sizes}}
