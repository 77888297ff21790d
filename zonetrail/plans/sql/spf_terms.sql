WITH terms AS (
    SELECT domain_id, value, unnest(words) AS term, generate_subscripts(words, 1)::INT - 1 AS term_no
    FROM (SELECT DISTINCT domain_id, value FROM dns_records WHERE record_type = 'TXT')
    JOIN {{sender_policies}} policies USING (value)
), parts AS (
    SELECT *, term[1] IN ('+', '-', '~', '?') AS qualified, if(qualified, term[2:], term) AS body,
           regexp_extract(body, '^[^:=/]*') AS mechanism, body[length(mechanism) + 1:] AS remainder
    FROM terms
    WHERE term_no > 0
)
SELECT domain_id, value, term_no, if(qualified, term[1], '+') AS qualifier, mechanism,
       CASE WHEN remainder[1] IN (':', '=') THEN remainder[2:] WHEN remainder <> '' THEN remainder END AS argument
FROM parts
