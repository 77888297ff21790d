WITH live AS (
    SELECT s.*, words, list_extract([w FOR w IN words IF w IN ('-all', '~all', '?all', '+all', 'all')], 1) AS catch_all
    FROM {{live_state}} s
    LEFT JOIN {{sender_policies}} p ON p.value = s.value AND s.record_type = 'TXT'
)
SELECT name,
       count(*) FILTER (record_type = 'MX' AND value <> '0 .') AS n_mx,
       count(*) FILTER (record_type = 'MX' AND value = '0 .') > 0 AS null_mx,
       count(words) AS n_spf,
       CASE
           WHEN n_spf = 0 THEN 'none'
           WHEN n_spf > 1 THEN 'multiple'
           WHEN max(catch_all) = '-all' THEN 'fail'
           WHEN max(catch_all) = '~all' THEN 'softfail'
           WHEN max(catch_all) = '?all' THEN 'neutral'
           WHEN max(catch_all) IS NOT NULL THEN 'pass'
           ELSE 'unstated'
       END AS spf_default
FROM domains
LEFT JOIN live ON live.domain_id = domains.id
GROUP BY name
