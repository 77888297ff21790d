SELECT name, record_type,
       CASE
           WHEN length(name) > 253 OR regexp_matches(name, '^\.|\.\.|\.$|[^.]{64}') THEN 'malformed_name'
           WHEN response_id IS NULL THEN 'no_response'
           WHEN rcode = 'SERVFAIL' THEN 'server_failure'
           WHEN rcode = 'REFUSED' THEN 'refused'
           ELSE 'other'
       END AS cause,
       rcode, resolver
FROM {{expand_lookups}} planned
LEFT JOIN {{deciding_tries}} decided USING (name, record_type)
WHERE coalesce(status, 'error') = 'error'
