WITH newest AS (
    SELECT name, value FROM {{named_records}}
    WHERE record_type = 'TXT'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY name)
), terms AS (
    SELECT name, unnest(words) AS term FROM newest JOIN {{sender_policies}} policies USING (value)
), links AS (
    SELECT name AS source, rtrim(regexp_replace(term, '^[^:=]*.', ''), '.') AS target
    FROM terms
    WHERE starts_with(term, 'include:') OR starts_with(term, '+include:') OR starts_with(term, 'redirect=')
)
SELECT name, count(*) FILTER (target <> name) AS n_reached,
       coalesce(max(depth) FILTER (target <> name), 0) AS max_depth,
       count(*) FILTER (target = name) > 0 AS in_loop
FROM (SELECT DISTINCT name FROM terms)
LEFT JOIN {{link_distances}} distances ON source = name
GROUP BY name
