WITH sightings AS (
    SELECT name, record_type, resolved_at, unnest(answer_values) AS value FROM {{feed_results}} WHERE status = 'ok'
)
SELECT name, record_type, value, name IN (SELECT name FROM domains) AS known_domain,
       min(resolved_at) AS first_seen, count(*) AS n_sightings
FROM sightings
ANTI JOIN {{named_records}} known USING (name, record_type, value)
GROUP BY name, record_type, value
