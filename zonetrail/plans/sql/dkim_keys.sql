WITH split AS (
    SELECT DISTINCT domain_id, value, string_split(regexp_replace(value, '[" ]', '', 'g'), ';') AS pieces
    FROM dns_records
    WHERE record_type = 'TXT'
), signing_keys AS (
    SELECT domain_id, value,
           coalesce(list_extract([p[3:] FOR p IN pieces IF starts_with(p, 'k=')], 1), 'rsa') AS key_type,
           list_extract([p[3:] FOR p IN pieces IF starts_with(p, 'p=')], 1) AS public_key
    FROM split
    WHERE regexp_full_match(pieces[1], '[vV]=[dD][kK][iI][mM]1')
)
SELECT *, public_key IS NOT DISTINCT FROM '' AS revoked,
       if(public_key <> '', count(DISTINCT domain_id) OVER (PARTITION BY public_key), NULL) AS n_domains_sharing
FROM signing_keys
