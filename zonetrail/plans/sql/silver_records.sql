WITH tokenized AS (
    SELECT *,
           record_type = 'MX' AND regexp_full_match(value, '[0-9]{1,5} [^ ]+') AS is_mx,
           CASE WHEN record_type = 'TXT' AND regexp_full_match(value, '(?s)"([^"\\]|\\.)*"( "([^"\\]|\\.)*")*')
               THEN flatten([
                   regexp_extract_all(chunk, '(?s)\\([01]\d\d|2[0-4]\d|25[0-5])|\\.|[^\\]+')
                   FOR chunk IN regexp_extract_all(value, '(?s)"((?:[^"\\]|\\.)*)"', 1)
               ])
           END AS tokens
    FROM dns_records
), encoded AS (
    SELECT *,
           array_to_string([
               CASE
                   WHEN token[1] <> '\' THEN hex(token)
                   WHEN length(token) = 4 THEN printf('%02X', try_cast(token[2:] AS INT))
                   ELSE hex(token[2:])
               END
               FOR token IN tokens
           ], '') AS octets
    FROM tokenized
)
SELECT id, run_id, domain_id, record_type, value, ttl, collected_at,
       if(is_mx, try_cast(split_part(value, ' ', 1) AS INT), NULL) AS mx_priority,
       if(is_mx, nullif(rtrim(lower(split_part(value, ' ', 2)), '.'), ''), NULL) AS mx_host,
       if(record_type IN ('NS', 'CNAME') AND NOT contains(value, ' '),
          nullif(rtrim(lower(value), '.'), ''), NULL) AS target_host,
       if(tokens IS NULL, NULL, try(decode(unhex(coalesce(octets, ''))))) AS txt_content,
       CASE
           WHEN regexp_matches(txt_content, '^[vV]=[sS][pP][fF]1( |$)') THEN 'spf'
           WHEN regexp_matches(txt_content, '^[vV]=[dD][kK][iI][mM]1') THEN 'dkim'
           WHEN txt_content IS NOT NULL THEN 'other'
       END AS txt_kind
FROM encoded
