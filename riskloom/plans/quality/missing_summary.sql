SELECT 'loan_history' AS dataset, column_name, row_count, missing_count, missing_pct, distinct_count
FROM {{profile_loan_history}}
UNION ALL
SELECT 'credit_cases', feature, count(*), count(*) - count(text), 100 * (count(*) - count(text)) / count(*),
       count(DISTINCT text)
FROM {{credit_cells}}
GROUP BY feature
