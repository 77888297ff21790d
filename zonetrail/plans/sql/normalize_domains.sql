SELECT domain,
       rtrim(lower(
           regexp_replace(domain, '^[\pZ\x09-\x0D\x1C-\x1F\x85]+|[\pZ\x09-\x0D\x1C-\x1F\x85]+$', '', 'g')
       ), '.') AS name
FROM targets
WHERE domain IS NOT NULL
