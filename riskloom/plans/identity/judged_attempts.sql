-- Every attempt, once, with its verdict on the device's clock.
WITH typed AS (
    SELECT attempt_id, session_id, attempted_at, expires_at,
           regexp_replace(submitted_otp, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') IS DISTINCT FROM otp_code
               AND attempted_at <= expires_at AS is_wrong
    FROM (SELECT DISTINCT * FROM otp_attempts) LEFT JOIN otp_sessions USING (session_id)
), counted AS (
    SELECT *, sum(is_wrong::INT) OVER (PARTITION BY session_id ORDER BY attempted_at, attempt_id) AS wrong_so_far
    FROM typed
)
SELECT attempt_id, session_id, attempted_at,
       CASE WHEN expires_at IS NULL THEN 'NO_SESSION'
            WHEN attempted_at > expires_at THEN 'EXPIRED'
            WHEN wrong_so_far - is_wrong::INT >= 3 THEN 'MAX_ATTEMPTS'
            WHEN is_wrong THEN 'FAILED'
            ELSE 'VERIFIED' END AS status,
       CASE WHEN expires_at IS NOT NULL THEN greatest(3 - wrong_so_far, 0)::INT END AS attempts_remaining
FROM counted
