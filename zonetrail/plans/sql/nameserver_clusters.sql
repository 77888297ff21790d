WITH links AS (SELECT * FROM {{domain_resources}} WHERE record_type = 'NS')
SELECT name, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM {{linked_groups}}
