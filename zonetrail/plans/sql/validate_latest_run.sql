WITH answers AS (SELECT * FROM dns_records WHERE run_id = {{latest_finished_run_id}}),
     outcomes AS (SELECT * FROM resolution_log WHERE run_id = {{latest_finished_run_id}}),
     registered AS (SELECT id AS domain_id FROM domains WHERE id IN (SELECT domain_id FROM outcomes))
SELECT report, {{latest_finished_run_id}} AS run_id, state, row_count FROM {{report_sizes}}
