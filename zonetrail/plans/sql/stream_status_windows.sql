SELECT to_timestamp(floor(epoch(resolved_at) / 3600) * 3600) AS window_start, record_type,
       count(*) AS n_lookups,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'noanswer') AS n_noanswer,
       count(*) FILTER (status = 'nxdomain') AS n_nxdomain,
       count(*) FILTER (status = 'timeout') AS n_timeout,
       n_lookups - n_ok - n_noanswer - n_nxdomain - n_timeout AS n_error,
       (n_ok + n_noanswer) / n_lookups AS success_rate
FROM {{feed_results}}
GROUP BY 1, 2
