WITH RECURSIVE uses AS (
    SELECT * FROM {{domain_resources}}
), priors AS (
    SELECT name, name IN {{flagged_names}} AS flagged FROM domains
), scores (name, flagged, risk, passes) AS (
    SELECT name, flagged, flagged::DOUBLE, 0 FROM priors
    UNION ALL
    SELECT name, flagged, 0.15 * flagged::DOUBLE + 0.85 * avg(resource_risk), passes + 1
    FROM (
        SELECT name, flagged, passes, avg(risk) OVER (PARTITION BY resource) AS resource_risk
        FROM scores JOIN uses USING (name)
        WHERE passes < 10
    )
    GROUP BY name, flagged, passes
)
SELECT name, priors.flagged, coalesce(risk, priors.flagged::DOUBLE) AS risk
FROM priors
LEFT JOIN (SELECT * FROM scores WHERE passes = 10) USING (name)
