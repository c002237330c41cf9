SELECT application_id, revision, applicant_id, submitted_at, loan_amount_requested, monthly_income_declared, defaulted,
       min(received_at) OVER (PARTITION BY application_id) AS first_received_at
FROM applications
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY revision DESC) = 1
