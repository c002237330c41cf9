WITH forms AS (
    SELECT application_id, regexp_replace(mobile_number, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS dialled
    FROM {{current_forms}}
), sent AS (
    SELECT application_id, session_id,
           regexp_replace(mobile_number, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS dialled
    FROM otp_sessions
), counted AS (
    SELECT application_id,
           coalesce(regexp_full_match(dialled, '[6-9][0-9]{9}'), false) AS format_valid,
           count(DISTINCT session_id) AS session_count,
           count(attempt_id) AS attempt_count,
           min(attempted_at) FILTER (status = 'VERIFIED') AS verified_at
    FROM forms LEFT JOIN sent USING (application_id, dialled) LEFT JOIN {{judged_attempts}} USING (session_id)
    GROUP BY application_id, dialled
)
SELECT *, CASE WHEN NOT format_valid THEN false
               WHEN verified_at IS NOT NULL THEN true
               WHEN attempt_count > 0 THEN false END AS mobile_verified
FROM counted
