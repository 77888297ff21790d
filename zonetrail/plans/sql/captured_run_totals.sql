SELECT count(*) AS n_lookups,
       coalesce(sum(len(records)), 0)::BIGINT AS total_records,
       count(*) FILTER (status NOT IN ('ok', 'noanswer')) AS total_errors
FROM {{resolve_captured}}
