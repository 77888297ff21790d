WITH medians AS (
    SELECT name, record_type, quantile_disc(ttl, 0.5) AS median_ttl
    FROM {{named_records}}
    WHERE ttl IS NOT NULL
    GROUP BY ALL
)
SELECT *, quantile_disc(median_ttl, 0.5) OVER of_type AS type_median,
       (rank() OVER (of_type ORDER BY median_ttl) - 1) / count(*) OVER of_type AS share_below
FROM medians
WINDOW of_type AS (PARTITION BY record_type)
QUALIFY share_below < 0.05 AND median_ttl < type_median
