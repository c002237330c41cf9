WITH lines AS (
    SELECT application_id, txn_id, txn_type, amount, posted_at <= submitted_at AND t.received_at <= submitted_at AS is_known,
           date_trunc('month', make_timestamp(epoch_us(posted_at)))::DATE AS month_start
    FROM {{current_forms}} JOIN (SELECT DISTINCT * FROM bank_transactions) t USING (account_id)
), counts AS (
    SELECT application_id, count(*) FILTER (is_known) AS known_txns, count(*) FILTER (NOT is_known) AS later_txns
    FROM lines
    GROUP BY application_id
), calendar AS (
    SELECT application_id,
           unnest(generate_series(min(month_start)::TIMESTAMP, max(month_start)::TIMESTAMP, INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM lines
    WHERE is_known
    GROUP BY application_id
), months AS (
    SELECT application_id, month_start,
           coalesce(sum(amount) FILTER (txn_type = 'CREDIT'), 0) AS credits,
           coalesce(sum(amount) FILTER (txn_type = 'DEBIT'), 0) AS debits,
           coalesce(sum(amount) FILTER (txn_type = 'OPENING'), 0) AS opening,
           count(*) FILTER (txn_type = 'BOUNCE') AS bounces
    FROM calendar LEFT JOIN (SELECT * FROM lines WHERE is_known) USING (application_id, month_start)
    GROUP BY application_id, month_start
), means AS (
    SELECT application_id, count(*) AS period_months,
           round(sum(credits) * 100 / count(*)) AS credit_cents,
           round(sum(debits) * 100 / count(*)) AS debit_cents,
           round(sum(credits - debits) * 100 / count(*)) AS cashflow_cents,
           round(sum(balance) * 100 / count(*)) AS balance_cents,
           stddev_samp(credits * 100) AS deviation_cents,
           count(*) FILTER (balance < 0)::INT AS negative_balance_frequency,
           sum(bounces)::BIGINT AS bounce_count
    FROM (SELECT *, sum(opening + credits - debits) OVER (PARTITION BY application_id ORDER BY month_start) AS balance
          FROM months)
    GROUP BY application_id
), known AS (
    SELECT application_id,
           (credit_cents / 100)::DECIMAL(18, 2) AS avg_monthly_credits,
           (cashflow_cents / 100)::DECIMAL(18, 2) AS avg_monthly_cashflow,
           (balance_cents / 100)::DECIMAL(18, 2) AS avg_monthly_balance,
           CASE WHEN period_months = 1 OR credit_cents <= 0 THEN 1
                ELSE round(greatest(10000 - 10000 * deviation_cents / credit_cents, 0)) / 10000 END
               AS income_stability_score,
           round(10000 * nullif(debit_cents, 0) / nullif(credit_cents, 0)) / 10000 AS expense_to_income_ratio,
           negative_balance_frequency, bounce_count
    FROM means
)
SELECT application_id, coalesce(known_txns, 0) AS known_txns, coalesce(later_txns, 0) AS later_txns,
       k.* EXCLUDE (application_id),
       (k.avg_monthly_credits, k.avg_monthly_cashflow, k.avg_monthly_balance, k.income_stability_score,
        k.expense_to_income_ratio, k.negative_balance_frequency, k.bounce_count)
       IS DISTINCT FROM
       (s.avg_monthly_credits, s.avg_monthly_cashflow, s.avg_monthly_balance, s.income_stability_score,
        s.expense_to_income_ratio, s.negative_balance_frequency, s.bounce_count) AS has_leak
FROM {{current_forms}}
LEFT JOIN counts USING (application_id)
LEFT JOIN known k USING (application_id)
LEFT JOIN {{bank_statement_summary}} s USING (account_id)
