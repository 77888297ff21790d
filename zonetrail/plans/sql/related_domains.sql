WITH telling AS (
    SELECT name, resource, count(*) OVER (PARTITION BY name) AS size FROM {{domain_resources}} WHERE n_users <= 50
), pairs AS (
    SELECT a.name, b.name AS related_name, count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM telling a
    JOIN telling b ON a.resource = b.resource AND a.name <> b.name
    GROUP BY a.name, b.name, a.size, b.size
)
SELECT name, (row_number() OVER (PARTITION BY name ORDER BY similarity DESC, related_name))::INT AS related_rank,
       related_name, n_shared, similarity
FROM pairs
QUALIFY related_rank <= 5
