SELECT value, words
FROM (
    SELECT DISTINCT value,
           [w FOR w IN string_split(lower(replace(replace(value, '" "', ''), '"', '')), ' ') IF w <> ''] AS words
    FROM dns_records
    WHERE record_type = 'TXT'
)
WHERE words[1] = 'v=spf1'
