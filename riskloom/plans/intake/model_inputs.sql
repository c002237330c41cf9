-- The 20 model inputs in training order, the numerical ones with their allowed range.
SELECT * FROM (VALUES
    (1, 'status_existing_checking_account', NULL, NULL),
    (2, 'duration_in_months', 1, 120),
    (3, 'credit_history', NULL, NULL),
    (4, 'purpose', NULL, NULL),
    (5, 'credit_amount', 100, 200000),
    (6, 'savings_account_bonds', NULL, NULL),
    (7, 'present_employment_since', NULL, NULL),
    (8, 'installment_rate_pct_disposable_income', 1, 4),
    (9, 'personal_status_sex', NULL, NULL),
    (10, 'other_debtors_guarantors', NULL, NULL),
    (11, 'present_residence_since', 1, 4),
    (12, 'property', NULL, NULL),
    (13, 'age_years', 18, 100),
    (14, 'other_installment_plans', NULL, NULL),
    (15, 'housing', NULL, NULL),
    (16, 'existing_credits_count', 1, 4),
    (17, 'job', NULL, NULL),
    (18, 'people_liable_maintenance', 1, 2),
    (19, 'telephone', NULL, NULL),
    (20, 'foreign_worker', NULL, NULL)
) inputs (turn, field_name, lowest, highest)
