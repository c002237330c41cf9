SELECT attempt_id, session_id, status, attempts_remaining FROM {{judged_attempts}}
