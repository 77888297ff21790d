SELECT max(id)
FROM runs
WHERE finished_at IS NOT NULL
