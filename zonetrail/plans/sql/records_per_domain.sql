SELECT name, (SELECT count(*) FROM dns_records WHERE domain_id = d.id) AS record_count
FROM domains d
