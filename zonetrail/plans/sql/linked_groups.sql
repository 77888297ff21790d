-- Reads links(name, resource). The least name of each resource spreads until it can go no further.
WITH RECURSIVE hubs AS (
    SELECT name, min(name) OVER (PARTITION BY resource) AS hub FROM links
), edges AS (
    SELECT name AS a, hub AS b FROM hubs UNION SELECT hub, name FROM hubs
), reached (name, origin) AS (
    SELECT hub, hub FROM hubs
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = name WHERE origin < b
)
SELECT name, min(origin) AS cluster FROM reached GROUP BY name
