WITH snapshots AS (
    SELECT name, list(DISTINCT value) AS addresses,
           lag(list(DISTINCT value)) OVER (PARTITION BY name ORDER BY run_id) AS previous
    FROM {{named_records}}
    WHERE record_type = 'A'
    GROUP BY name, run_id
), steps AS (
    SELECT *,
           CASE WHEN previous IS NOT NULL
               THEN 1 - len(list_intersect(addresses, previous)) / list_unique(addresses || previous)
           END AS turnover
    FROM snapshots
)
SELECT name, count(*) AS n_snapshots, list_unique(flatten(list(addresses)))::BIGINT AS n_addresses,
       count(*) FILTER (turnover > 0) AS n_rotations, avg(turnover) AS mean_turnover
FROM steps
GROUP BY name
HAVING count(*) > 1
