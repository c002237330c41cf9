SELECT count(*) AS row_count, count(gap) AS checked_count, count(*) - count(gap) AS unchecked_count,
       count(*) FILTER (gap > 0.0051) AS mismatch_count, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM (
    SELECT CASE WHEN monthly_income > 0 AND existing_emi >= 0 AND isfinite(debt_to_income_ratio)
                THEN abs(debt_to_income_ratio - existing_emi / monthly_income) END AS gap
    FROM loan_history
)
