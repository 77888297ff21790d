WITH hosts AS (
    SELECT regexp_extract(url, '^[A-Za-z]+://([^/?#]*)', 1) AS authority,
           regexp_replace(regexp_replace(authority, '(?s)^.*@', ''), ':[0-9]*$', '') AS host
    FROM pages
)
SELECT rtrim(lower(host), '.') AS name, count(*) AS n_urls
FROM hosts
WHERE regexp_full_match(host, '[A-Za-z0-9.-]+') AND rtrim(host, '.') <> ''
GROUP BY 1
