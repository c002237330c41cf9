WITH payments AS (
    SELECT *, (amount * 100)::DOUBLE AS cents
    FROM {{posted_transactions}}
    WHERE txn_type IN ('CREDIT', 'DEBIT') AND amount > 0
), fences AS (
    SELECT account_id, txn_type, count(*) AS group_count,
           2.5 * quantile_cont(cents, 0.75) - 1.5 * quantile_cont(cents, 0.25) AS fence
    FROM payments
    GROUP BY account_id, txn_type
)
SELECT txn_id, account_id, txn_type, amount, fence / 100 AS upper_fence, group_count
FROM payments JOIN fences USING (account_id, txn_type)
WHERE cents > fence
