WITH counts AS (
    SELECT run_id, record_type, count(*) AS n_lookups, count(*) FILTER (status NOT IN ('ok', 'noanswer')) AS n_failures
    FROM resolution_log
    GROUP BY ALL
), rates AS (
    SELECT *, n_failures / n_lookups AS failure_rate,
           (SELECT sum(e.n_failures) / sum(e.n_lookups) FROM counts e
            WHERE e.record_type = c.record_type AND e.run_id < c.run_id) AS baseline_rate
    FROM counts c
)
SELECT *, coalesce(failure_rate > 2 * baseline_rate, false) AS is_spike FROM rates
