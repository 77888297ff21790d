SELECT name, count(l.id) AS attempts, count(*) FILTER (status NOT IN ('ok', 'noanswer')) AS failures,
       (attempts - failures) / nullif(attempts, 0) AS success_rate
FROM domains d
LEFT JOIN resolution_log l ON l.domain_id = d.id
GROUP BY name
