SELECT application_id,
       CASE WHEN isfinite(monthly_expenses) AND monthly_expenses >= 0 THEN projected_total_emi + monthly_expenses END
           AS fixed_obligations,
       round(10000 * fixed_obligations / monthly_income_declared + 1e-9) / 10000 AS foir,
       CASE WHEN foir IS NULL THEN 'INVALID'
            WHEN foir <= 0.50 THEN 'WITHIN'
            WHEN foir <= 0.60 THEN 'BORDERLINE'
            ELSE 'EXCEEDED' END AS foir_status
FROM {{current_forms}} JOIN {{debt_analysis}} USING (application_id)
