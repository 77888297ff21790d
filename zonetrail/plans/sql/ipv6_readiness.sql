SELECT name, (SELECT count(*) FROM dns_records WHERE domain_id = d.id AND record_type = 'AAAA') AS aaaa_count
FROM domains d
