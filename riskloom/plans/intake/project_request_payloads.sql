WITH typed AS (
    SELECT request_id, field_name, turn,
           CASE WHEN isfinite(number) THEN number END AS finite,
           CASE WHEN json_kind IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN text END AS code
    FROM {{request_fields}} LEFT JOIN {{model_inputs}} USING (field_name)
)
SELECT request_id, body IS NULL AS is_malformed,
       max(code) FILTER (turn = 1) AS status_existing_checking_account,
       max(finite) FILTER (turn = 2) AS duration_in_months,
       max(code) FILTER (turn = 3) AS credit_history,
       max(code) FILTER (turn = 4) AS purpose,
       max(finite) FILTER (turn = 5) AS credit_amount,
       max(code) FILTER (turn = 6) AS savings_account_bonds,
       max(code) FILTER (turn = 7) AS present_employment_since,
       max(finite) FILTER (turn = 8) AS installment_rate_pct_disposable_income,
       max(code) FILTER (turn = 9) AS personal_status_sex,
       max(code) FILTER (turn = 10) AS other_debtors_guarantors,
       max(finite) FILTER (turn = 11) AS present_residence_since,
       max(code) FILTER (turn = 12) AS property,
       max(finite) FILTER (turn = 13) AS age_years,
       max(code) FILTER (turn = 14) AS other_installment_plans,
       max(code) FILTER (turn = 15) AS housing,
       max(finite) FILTER (turn = 16) AS existing_credits_count,
       max(code) FILTER (turn = 17) AS job,
       max(finite) FILTER (turn = 18) AS people_liable_maintenance,
       max(code) FILTER (turn = 19) AS telephone,
       max(code) FILTER (turn = 20) AS foreign_worker,
       CASE WHEN NOT is_malformed THEN 20 - count(turn) END::INT AS absent_count,
       CASE WHEN NOT is_malformed
            THEN coalesce(list(field_name ORDER BY field_name) FILTER (turn IS NULL AND field_name IS NOT NULL), [])
       END AS extra_fields
FROM {{request_bodies}} LEFT JOIN typed USING (request_id)
GROUP BY request_id, is_malformed
