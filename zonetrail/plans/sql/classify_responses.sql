SELECT response_id, name, record_type, attempt, status, status NOT IN ('ok', 'noanswer') AS is_error, records
FROM {{classified_tries}}
