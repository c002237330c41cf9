WITH counts AS (
    SELECT dataset, count(*) FILTER (defaulted = 0) AS non_defaults, count(*) FILTER (defaulted = 1) AS defaults,
           count(*) - non_defaults - defaults AS unlabelled
    FROM (
        SELECT 'loan_history' AS dataset, defaulted FROM loan_history
        UNION ALL SELECT 'credit_cases', defaulted FROM credit_cases
    )
    GROUP BY dataset
)
SELECT *, 100 * defaults / nullif(non_defaults + defaults, 0) AS default_pct,
       non_defaults / nullif(defaults, 0) AS imbalance_ratio,
       CASE WHEN default_pct > 30 THEN 'high_default_rate'
            WHEN default_pct < 15 THEN 'significant_imbalance'
            WHEN default_pct IS NOT NULL THEN 'moderate_imbalance' END AS balance_label,
       (non_defaults + defaults) / nullif(2 * non_defaults, 0) AS weight_non_default,
       (non_defaults + defaults) / nullif(2 * defaults, 0) AS weight_default
FROM counts
