WITH sourced AS (
    SELECT application_id, coalesce(full_name, '') AS full_name,
           unnest(['PAN', 'KYC', 'BANK']) AS name_source,
           unnest([registered_name, name_from_kyc, bank_account_name]) AS other_name
    FROM {{registered_forms}} JOIN {{kyc_attach}} USING (application_id)
), folded AS (
    SELECT application_id, name_source,
           lower(regexp_replace(full_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS a,
           lower(regexp_replace(other_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS b
    FROM sourced
    WHERE other_name <> ''
)
SELECT application_id, name_source,
       CASE WHEN a = '' OR b = '' THEN 'empty'
            WHEN a = b THEN 'equal'
            WHEN contains(a, b) OR contains(b, a) THEN 'contained'
            WHEN list_has_any([word FOR word IN regexp_split_to_array(a, '[\t-\r\x85\pZ]+') IF length(word) > 1],
                              regexp_split_to_array(b, '[\t-\r\x85\pZ]+')) THEN 'shared_word'
            ELSE 'different' END AS match_kind,
       match_kind NOT IN ('empty', 'different') AS is_consistent
FROM folded
