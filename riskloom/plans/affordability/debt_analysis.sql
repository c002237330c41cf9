-- The 1e-9 lifts a true half that floating point left just short.
WITH inputs AS (
    SELECT application_id, coalesce(bureau_emi, existing_emi_monthly) AS existing, monthly_income_declared AS income,
           loan_amount_requested AS principal, loan_tenure_months AS months, 14 / 1200 AS rate
    FROM {{current_forms}} JOIN {{existing_obligations}} USING (application_id)
), figures AS (
    SELECT application_id, existing AS total_existing_emi,
           round(10000 * existing / income + 1e-9) / 10000 AS debt_to_income_ratio,
           round(10000 * principal / (12 * income) + 1e-9) / 10000 AS loan_to_income_ratio,
           round(100 * principal * rate / (1 - pow(1 + rate, -months)) + 1e-9) / 100 AS new_emi,
           round(100 * (existing + new_emi) + 1e-9) / 100 AS projected_total_emi,
           round(10000 * projected_total_emi / income + 1e-9) / 10000 AS projected_dti
    FROM inputs
    WHERE isfinite(existing) AND isfinite(income) AND isfinite(principal)
      AND existing >= 0 AND income > 0 AND principal > 0 AND months > 0
)
SELECT application_id, figures.* EXCLUDE (application_id),
       CASE WHEN projected_dti IS NULL THEN 'INVALID'
            WHEN projected_dti < 0.30 THEN 'LOW_DEBT'
            WHEN projected_dti < 0.50 THEN 'MODERATE_DEBT'
            WHEN projected_dti < 0.60 THEN 'HIGH_DEBT'
            ELSE 'VERY_HIGH_DEBT' END AS assessment
FROM inputs LEFT JOIN figures USING (application_id)
