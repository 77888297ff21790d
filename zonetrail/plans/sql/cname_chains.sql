WITH RECURSIVE aliases AS (
    SELECT name, rtrim(lower(arg_max(value, (run_id, id))), '.') AS target
    FROM {{named_records}}
    WHERE record_type = 'CNAME'
    GROUP BY name
), ended (name, final_name, hops) AS (
    SELECT name, target, 1 FROM aliases WHERE target NOT IN (SELECT name FROM aliases)
    UNION ALL
    SELECT aliases.name, final_name, hops + 1 FROM aliases JOIN ended ON ended.name = aliases.target
)
SELECT name, final_name, hops,
       CASE
           WHEN hops IS NULL THEN 'loop'
           WHEN final_name IN (SELECT name FROM domains) THEN 'tracked'
           ELSE 'external'
       END AS ending
FROM aliases
LEFT JOIN ended USING (name)
