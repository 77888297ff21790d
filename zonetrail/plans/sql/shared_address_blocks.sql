WITH uses AS (
    SELECT DISTINCT domain_id, value, string_split(value, '.') AS octets FROM dns_records WHERE record_type = 'A'
), well_formed AS (
    SELECT *, array_to_string(octets[1:3], '.') || '.0/24' AS block, count(*) OVER (PARTITION BY value) AS n_users
    FROM uses
    WHERE len(octets) = 4 AND list_bool_and([o IS NOT DISTINCT FROM try_cast(o AS UTINYINT)::VARCHAR FOR o IN octets])
)
SELECT block, count(DISTINCT domain_id) AS n_domains, count(DISTINCT value) AS n_addresses,
       first(value ORDER BY n_users DESC, try_cast(octets[4] AS INT)) AS top_address, max(n_users) AS top_domains
FROM well_formed
GROUP BY block
HAVING n_domains > 1
