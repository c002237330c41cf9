-- The eight scorecard inputs, with their coefficients, of every loan that has all of them.
SELECT record_id, feature, x, coefficient::DOUBLE AS coefficient
FROM {{loan_numbers}}
JOIN (VALUES
    ('credit_score', -0.011),
    ('credit_utilization_pct', 0.02),
    ('debt_to_income_ratio', 3),
    ('late_payment_count', 0.25),
    ('previous_defaults', 0.5),
    ('employment_years', -0.03),
    ('monthly_income', -0.000002),
    ('average_bank_balance', -0.000003)
) scorecard (feature, coefficient) USING (feature)
QUALIFY count(x) OVER (PARTITION BY record_id) = 8
