SELECT d.name, r.*
FROM dns_records r
JOIN domains d ON d.id = r.domain_id
