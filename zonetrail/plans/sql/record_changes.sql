SELECT domain_id, record_type, prev_run_id, run_id, value, if(value IN answers, 'added', 'removed') AS change
FROM (SELECT *, unnest(answers || prev_answers) AS value FROM {{conclusive_series}} WHERE position > 1)
WHERE (value IN answers) <> (value IN prev_answers)
