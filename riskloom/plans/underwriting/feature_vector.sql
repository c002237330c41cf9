SELECT application_id, age, employment_type, employment_length_years, monthly_income_declared AS monthly_income,
       income_stability_score, difference_pct AS declared_vs_detected_income_diff_pct, existing_emi_monthly,
       CASE WHEN isfinite(monthly_income + existing_emi_monthly) AND monthly_income > 0 AND existing_emi_monthly >= 0
            THEN round(10000 * existing_emi_monthly / monthly_income + 1e-9) / 10000 END AS debt_to_income_ratio,
       CASE WHEN isfinite(monthly_income + loan_amount_requested) AND monthly_income > 0 AND loan_amount_requested > 0
            THEN round(10000 * loan_amount_requested / (12 * monthly_income) + 1e-9) / 10000 END
           AS loan_to_income_ratio,
       existing_loan_count, loan_amount_requested, credit_score, credit_utilization_ratio, late_payment_count,
       previous_defaults, credit_history_length_months, recent_credit_enquiries,
       avg_monthly_balance::DOUBLE AS avg_monthly_balance, avg_monthly_cashflow::DOUBLE AS avg_monthly_cashflow,
       expense_to_income_ratio, negative_balance_frequency, bounce_count
FROM {{current_forms}}
JOIN {{applicant_age}} USING (application_id)
JOIN {{income_verification}} USING (application_id)
JOIN {{bureau_attach}} USING (application_id)
LEFT JOIN {{bank_statement_summary}} USING (account_id)
