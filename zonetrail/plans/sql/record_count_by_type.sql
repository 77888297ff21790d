SELECT record_type, count(*) AS total
FROM dns_records
GROUP BY ALL
