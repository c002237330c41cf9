WITH cells AS (SELECT feature, nullif(raw, 'NaN') AS x FROM {{loan_numbers}})
SELECT *, violations = 0 AS passed
FROM (
    SELECT feature AS column_name, if(feature = 'loan_term_months', '<= 0', '< 0') AS rule_text,
           count(*) FILTER (x < 0 OR (x = 0 AND feature = 'loan_term_months')) AS violations
    FROM cells
    GROUP BY feature
    UNION ALL
    SELECT 'age', '> 120', count(*) FROM loan_history WHERE age > 120
)
