WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, domain_id) AS n_providers,
           count(DISTINCT domain_id) OVER (PARTITION BY run_id) AS run_domains
    FROM {{provider_use}}
)
SELECT run_id, provider, count(*) AS n_domains, count(*) FILTER (n_providers = 1) AS n_sole,
       count(*) / max(run_domains) AS share,
       (rank() OVER (PARTITION BY run_id ORDER BY count(*) DESC))::INT AS provider_rank
FROM used
GROUP BY run_id, provider
