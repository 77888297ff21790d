WITH links AS (SELECT * FROM {{domain_resources}} WHERE n_users BETWEEN 2 AND 10)
SELECT cluster, count(DISTINCT name) AS n_domains, count(DISTINCT resource) AS n_resources,
       count(DISTINCT name) FILTER (name IN {{flagged_names}}) AS n_flagged
FROM {{linked_groups}} members
JOIN links USING (name)
GROUP BY cluster
