WITH compared AS (
    SELECT application_id, pan_number, is_registered, pan IS NOT NULL AS format_valid,
           CASE WHEN is_registered THEN coalesce(
               lower(regexp_replace(full_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
               = lower(regexp_replace(registered_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), false)
           END AS name_match,
           CASE WHEN is_registered THEN coalesce(date_of_birth = registered_dob, false) END AS dob_match
    FROM {{registered_forms}}
)
SELECT application_id, format_valid, name_match, dob_match,
       CASE WHEN pan_number IS NULL THEN 'PENDING'
            WHEN NOT format_valid THEN 'FAILED'
            WHEN name_match AND dob_match THEN 'VERIFIED'
            ELSE 'MANUAL_REVIEW' END AS status,
       CASE WHEN pan_number IS NULL THEN 'not_given'
            WHEN NOT format_valid THEN 'bad_format'
            WHEN NOT is_registered THEN 'not_registered'
            WHEN NOT name_match THEN 'name_mismatch'
            WHEN NOT dob_match THEN 'dob_mismatch' END AS reason,
       CASE WHEN pan_number IS NOT NULL THEN coalesce(name_match AND dob_match, false) END AS pan_verified
FROM compared
