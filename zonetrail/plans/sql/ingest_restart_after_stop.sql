SELECT run_id, finished, n_lookups, total_records, total_errors
FROM {{run_ledger}}
UNION ALL
SELECT {{next_run_id}}, true, *
FROM {{captured_run_totals}}
