WITH posted AS {{posted_transactions}},
calendar AS (
    SELECT account_id,
           unnest(generate_series(min(month_start)::TIMESTAMP, max(month_start)::TIMESTAMP, INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM posted
    GROUP BY account_id
), months AS (
    SELECT account_id, month_start,
           coalesce(sum(amount) FILTER (txn_type = 'CREDIT'), 0)::DECIMAL(18, 2) AS credits,
           coalesce(sum(amount) FILTER (txn_type = 'DEBIT'), 0)::DECIMAL(18, 2) AS debits,
           coalesce(sum(amount) FILTER (txn_type = 'OPENING'), 0) AS opening,
           count(*) FILTER (txn_type = 'BOUNCE') AS bounce_count,
           count(txn_id) AS txn_count
    FROM calendar LEFT JOIN posted USING (account_id, month_start)
    GROUP BY account_id, month_start
)
SELECT account_id, month_start, credits, debits,
       (sum(opening + credits - debits) OVER (PARTITION BY account_id ORDER BY month_start))::DECIMAL(18, 2)
           AS closing_balance,
       bounce_count, txn_count
FROM months
