WITH cells AS (
    SELECT record_id, feature, x FROM {{loan_numbers}}
    UNION ALL
    SELECT record_id, 'defaulted', CASE WHEN defaulted IN (0, 1) THEN defaulted END FROM loan_history
)
SELECT a.feature AS column_a, b.feature AS column_b, count(a.x + b.x) AS pair_count,
       nullif(corr(a.x, b.x), 'NaN') AS correlation,
       coalesce(column_a <> column_b AND abs(correlation) > 0.80, false) AS is_high
FROM cells a JOIN cells b USING (record_id)
GROUP BY a.feature, b.feature
