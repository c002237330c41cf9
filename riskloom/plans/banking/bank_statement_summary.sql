-- Means are taken in whole cents, where a half is exact in floating point.
WITH accounts AS (
    SELECT account_id, count(*)::INT AS period_months,
           round(sum(credits) * 100 / count(*)) AS credit_cents,
           round(sum(debits) * 100 / count(*)) AS debit_cents,
           round(sum(credits - debits) * 100 / count(*)) AS cashflow_cents,
           round(sum(closing_balance) * 100 / count(*)) AS balance_cents,
           min(closing_balance) AS min_monthly_balance,
           count(*) FILTER (credits > 0)::INT AS salary_months_detected,
           stddev_samp(credits * 100) AS deviation_cents,
           count(*) FILTER (closing_balance < 0)::INT AS negative_balance_frequency,
           sum(bounce_count)::BIGINT AS bounce_count
    FROM {{monthly_statements}}
    GROUP BY account_id
)
SELECT account_id, period_months,
       (credit_cents / 100)::DECIMAL(18, 2) AS avg_monthly_credits,
       (debit_cents / 100)::DECIMAL(18, 2) AS avg_monthly_debits,
       (cashflow_cents / 100)::DECIMAL(18, 2) AS avg_monthly_cashflow,
       (balance_cents / 100)::DECIMAL(18, 2) AS avg_monthly_balance,
       min_monthly_balance, salary_months_detected,
       CASE WHEN period_months = 1 OR credit_cents <= 0 THEN 1
            ELSE round(greatest(10000 - 10000 * deviation_cents / credit_cents, 0)) / 10000 END
           AS income_stability_score,
       round(10000 * nullif(debit_cents, 0) / nullif(credit_cents, 0)) / 10000 AS expense_to_income_ratio,
       negative_balance_frequency, bounce_count
FROM accounts
