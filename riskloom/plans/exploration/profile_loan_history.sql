WITH described AS (
    SELECT feature AS column_name, 'numerical' AS column_role, count(*) AS row_count, count(x) AS present,
           count(DISTINCT x) AS distinct_count, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
           median(x) AS median_value,
           nullif(corr(x, defaulted) FILTER (defaulted IN (0, 1)), 'NaN') AS target_correlation
    FROM {{loan_numbers}}
    GROUP BY feature
    UNION ALL BY NAME
    SELECT unnest(['applicant_id', 'employment_type', 'defaulted']) AS column_name,
           unnest(['identifier', 'categorical', 'target']) AS column_role, count(*) AS row_count,
           unnest([count(applicant_id), count(employment_type), count(defaulted)]) AS present,
           unnest([count(DISTINCT applicant_id), count(DISTINCT employment_type), count(DISTINCT defaulted)])
               AS distinct_count
    FROM loan_history
)
SELECT column_name, column_role, row_count, row_count - present AS missing_count,
       100 * missing_count / nullif(row_count, 0) AS missing_pct, distinct_count, min_value, max_value, mean_value,
       median_value, target_correlation,
       CASE WHEN target_correlation IS NOT NULL
            THEN row_number() OVER (ORDER BY target_correlation DESC NULLS LAST, column_name) END::INT
           AS correlation_rank
FROM described
