WITH published AS (
    SELECT d.id, name,
           count(*) FILTER (record_type = 'A') AS n_a,
           count(*) FILTER (record_type = 'AAAA') AS n_aaaa,
           count(*) FILTER (record_type = 'MX') AS n_mx,
           count(*) FILTER (record_type = 'TXT') AS n_txt,
           count(*) FILTER (record_type = 'NS') AS n_ns,
           count(*) FILTER (record_type = 'CNAME') AS n_cname,
           avg(ttl) AS avg_ttl, min(ttl) AS min_ttl, max(ttl) AS max_ttl,
           n_aaaa > 0 AS has_ipv6,
           count(*) FILTER (record_type = 'TXT' AND lower(value)[1:8] IN ('"v=spf1 ', '"v=spf1"')) > 0 AS has_spf
    FROM domains d
    LEFT JOIN dns_records ON domain_id = d.id
    GROUP BY d.id, name
)
SELECT p.* EXCLUDE (id), success_rate,
       (SELECT count(*) FROM {{record_changes}} c WHERE c.domain_id = p.id) AS n_changes,
       name IN (SELECT name FROM {{stopped_resolving}}) AS stopped
FROM published p
JOIN {{resolution_success_rate}} rates USING (name)
