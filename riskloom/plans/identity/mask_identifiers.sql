SELECT application_id,
       CASE WHEN regexp_full_match(pan_number, '[A-Z]{5}[0-9]{4}[A-Z]') THEN 'XXXXX' || right(pan_number, 5)
            ELSE repeat('X', length(pan_number)) END AS pan_masked,
       CASE WHEN length(mobile_number) > 4 THEN repeat('X', length(mobile_number) - 4) || right(mobile_number, 4)
            ELSE repeat('X', length(mobile_number)) END AS mobile_masked,
       CASE WHEN length(account_number) > 4 THEN repeat('X', length(account_number) - 4) || right(account_number, 4)
            ELSE repeat('X', length(account_number)) END AS account_masked
FROM (
    SELECT application_id, regexp_replace(COLUMNS('_number$'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM {{current_forms}}
)
