SELECT domain_id, record_type, value, ttl, run_id, collected_at
FROM dns_records
QUALIFY row_number() OVER (
    PARTITION BY domain_id, record_type, value ORDER BY collected_at DESC NULLS LAST, run_id DESC, id DESC
) = 1
