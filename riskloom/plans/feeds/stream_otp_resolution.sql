WITH typed AS (
    SELECT attempt_id, session_id, received_at, received_at <= expires_at AS in_time,
           regexp_replace(submitted_otp, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') IS DISTINCT FROM otp_code
               AS is_wrong
    FROM (SELECT DISTINCT * FROM otp_attempts) LEFT JOIN otp_sessions USING (session_id)
), counted AS (
    SELECT *, sum(is_wrong::INT) OVER (PARTITION BY session_id ORDER BY received_at, attempt_id) AS wrong_so_far
    FROM typed
)
SELECT attempt_id, session_id,
       CASE WHEN in_time IS NULL THEN 'NO_SESSION'
            WHEN NOT in_time THEN 'EXPIRED'
            WHEN wrong_so_far - is_wrong::INT >= 3 THEN 'MAX_ATTEMPTS'
            WHEN is_wrong THEN 'FAILED'
            ELSE 'VERIFIED' END AS status,
       CASE WHEN in_time THEN greatest(3 - wrong_so_far, 0)::INT END AS attempts_remaining
FROM counted
