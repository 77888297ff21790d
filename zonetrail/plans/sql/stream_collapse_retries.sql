SELECT name, record_type, response_id, status, records, n_tries
FROM {{deciding_tries}}
