SELECT *,
       CASE WHEN status = 'ok' THEN [{'value': a, 'ttl': ttl} FOR a IN answers IF a IS NOT NULL] ELSE [] END AS records
FROM (
    SELECT DISTINCT *,
           CASE
               WHEN rcode = 'NOERROR' AND list_count(answers) > 0 THEN 'ok'
               WHEN rcode = 'NOERROR' THEN 'noanswer'
               WHEN rcode = 'NXDOMAIN' THEN 'nxdomain'
               WHEN rcode = 'TIMEOUT' THEN 'timeout'
               ELSE 'error'
           END AS status
    FROM responses
)
