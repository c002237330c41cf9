WITH cells AS (
    SELECT *
    FROM (SELECT case_id, COLUMNS(* EXCLUDE (case_id))::VARCHAR FROM credit_cases)
    UNPIVOT INCLUDE NULLS (code FOR feature IN (COLUMNS(* EXCLUDE (case_id))))
    WHERE feature IN (SELECT field_name FROM {{model_inputs}} WHERE lowest IS NULL)
)
SELECT case_id,
       max(code_label) FILTER (feature = 'status_existing_checking_account') AS status_existing_checking_account_label,
       max(code_label) FILTER (feature = 'credit_history') AS credit_history_label,
       max(code_label) FILTER (feature = 'purpose') AS purpose_label,
       max(code_label) FILTER (feature = 'savings_account_bonds') AS savings_account_bonds_label,
       max(code_label) FILTER (feature = 'present_employment_since') AS present_employment_since_label,
       max(code_label) FILTER (feature = 'personal_status_sex') AS personal_status_sex_label,
       max(code_label) FILTER (feature = 'other_debtors_guarantors') AS other_debtors_guarantors_label,
       max(code_label) FILTER (feature = 'property') AS property_label,
       max(code_label) FILTER (feature = 'other_installment_plans') AS other_installment_plans_label,
       max(code_label) FILTER (feature = 'housing') AS housing_label,
       max(code_label) FILTER (feature = 'job') AS job_label,
       max(code_label) FILTER (feature = 'telephone') AS telephone_label,
       max(code_label) FILTER (feature = 'foreign_worker') AS foreign_worker_label,
       (count(code) - count(code_label))::INT AS unknown_count
FROM cells LEFT JOIN category_codes USING (feature, code)
GROUP BY case_id
