SELECT v.domain_id, labelled_at, run_id, status, resolved_at, answers AS addresses
FROM (SELECT DISTINCT domain_id, labelled_at FROM domain_labels WHERE labelled_at IS NOT NULL) v
LEFT JOIN (SELECT * FROM {{answered_lookups}} WHERE conclusive AND record_type = 'A') l
    ON l.domain_id = v.domain_id AND resolved_at <= labelled_at
QUALIFY row_number() OVER (PARTITION BY v.domain_id, labelled_at ORDER BY resolved_at DESC, run_id DESC) = 1
