SELECT * EXCLUDE (closing_balance) FROM {{monthly_statements}} WHERE txn_count > 0
