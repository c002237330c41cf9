(SELECT 'head' AS table_end, * FROM loan_history ORDER BY record_id LIMIT 5)
UNION ALL
(SELECT 'tail', * FROM loan_history ORDER BY record_id DESC LIMIT 5)
