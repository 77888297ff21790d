WITH addresses AS (
    SELECT name, resolved_at, unnest(answers) AS answer
    FROM {{feed_results}}
    WHERE status = 'ok' AND record_type IN ('A', 'AAAA')
)
SELECT name, to_timestamp((floor(epoch(resolved_at) / 21600) - slides_back) * 21600) AS window_start,
       count(DISTINCT answer.value) AS n_addresses, avg(answer.ttl) AS avg_ttl
FROM (SELECT *, unnest([0, 1, 2, 3]) AS slides_back FROM addresses)
GROUP BY 1, 2
HAVING n_addresses >= 3 AND avg_ttl <= 60
