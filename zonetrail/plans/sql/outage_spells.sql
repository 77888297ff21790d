WITH states AS (
    SELECT a.*, started_at, count(*) FILTER (is_up) OVER (PARTITION BY name ORDER BY run_id) AS ups
    FROM {{domain_availability}} a
    JOIN runs ON runs.id = a.run_id
), spells AS (
    SELECT name, ups, min(run_id) AS first_down_run_id, count(*) AS n_down_runs
    FROM states
    WHERE NOT is_up
    GROUP BY ALL
)
SELECT s.name, first_down_run_id, n_down_runs, s.ups > 0 AS was_up, recovery.run_id AS recovered_run_id,
       (epoch_us(recovery.started_at) - epoch_us(runs.started_at)) / 1e6 AS down_seconds
FROM spells s
JOIN runs ON runs.id = first_down_run_id
LEFT JOIN (SELECT * FROM states WHERE is_up) recovery ON recovery.name = s.name AND recovery.ups = s.ups + 1
