SELECT feature, value, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share_pct,
       count(*) FILTER (defaulted IN (0, 1)) AS labelled_count, count(*) FILTER (defaulted = 1) AS defaults,
       100 * defaults / nullif(labelled_count, 0) AS default_rate_pct
FROM (
    UNPIVOT (
        SELECT defaulted,
               COLUMNS(['employment_type', 'loan_term_months', 'late_payment_count', 'previous_defaults'])::VARCHAR
        FROM loan_history
    ) ON COLUMNS(* EXCLUDE (defaulted)) INTO NAME feature VALUE value
)
GROUP BY feature, value
