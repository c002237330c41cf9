WITH worded AS (
    SELECT *, [upper(word) FOR word IN regexp_extract_all(coalesce(description, ''), '[A-Za-z]+')] AS words
    FROM {{posted_transactions}}
), months AS (
    SELECT account_id, month_start,
           sum(amount) FILTER (txn_type = 'CREDIT' AND list_contains(words, 'SALARY')) AS salary,
           sum(amount) FILTER (txn_type = 'DEBIT' AND list_has_any(words, ['EMI', 'LOAN', 'ECS'])) AS repaid,
           sum(amount) FILTER (txn_type = 'DEBIT' AND NOT list_has_any(words, ['EMI', 'LOAN', 'ECS'])) AS spent,
           count(*) FILTER (txn_type = 'CHEQUE_RETURN') AS returned
    FROM worded
    GROUP BY account_id, month_start
)
SELECT account_id,
       (date_diff('month', min(month_start), max(month_start)) + 1)::INT AS period_months,
       count(*) FILTER (salary > 0)::INT AS salary_months,
       CASE salary_months WHEN 0 THEN 'UNKNOWN' WHEN period_months THEN 'MONTHLY' ELSE 'IRREGULAR' END
           AS salary_frequency,
       (round(coalesce(sum(salary), 0) * 100 / period_months) / 100)::DECIMAL(18, 2) AS avg_salary_credit,
       (round(coalesce(sum(repaid), 0) * 100 / period_months) / 100)::DECIMAL(18, 2) AS detected_emi_payments,
       (round(coalesce(sum(spent), 0) * 100 / period_months) / 100)::DECIMAL(18, 2) AS avg_monthly_expenses,
       sum(returned)::BIGINT AS inward_cheque_returns
FROM months
GROUP BY account_id
