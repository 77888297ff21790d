WITH steps AS (
    SELECT domain_id, list(provider) AS providers,
           lag(list(provider)) OVER (PARTITION BY domain_id ORDER BY run_id) AS previous
    FROM {{provider_use}}
    GROUP BY domain_id, run_id
)
SELECT from_provider, to_provider, count(*) AS n_moves, count(DISTINCT domain_id) AS n_domains
FROM (SELECT *, unnest(providers) AS to_provider FROM (SELECT *, unnest(previous) AS from_provider FROM steps))
WHERE NOT list_contains(providers, from_provider) AND NOT list_contains(previous, to_provider)
GROUP BY ALL
