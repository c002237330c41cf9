-- Every transaction, once, with the UTC month that it was posted in.
SELECT DISTINCT txn_id, account_id, txn_type, amount, description,
       date_trunc('month', make_timestamp(epoch_us(posted_at)))::DATE AS month_start
FROM bank_transactions
