SELECT name
FROM domains
WHERE id IN (SELECT domain_id FROM domain_labels WHERE malicious = 1)
