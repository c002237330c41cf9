SELECT column_name, target_correlation, correlation_rank
FROM {{profile_loan_history}}
WHERE target_correlation IS NOT NULL
