WITH bands AS (
    SELECT feature, unnest([1, 2, 3]) AS bin_no, unnest(edges[1:3]) AS lower_edge, unnest(edges[2:4]) AS upper_edge
    FROM (VALUES
        ('credit_score', [599, 650, 720, 850]::DOUBLE[]),
        ('debt_to_income_ratio', [0, 0.25, 0.35, 1]),
        ('credit_utilization_pct', [0, 40, 70, 100]),
        ('monthly_income', [0, 50000, 90000, 200000])
    ) listed (feature, edges)
)
SELECT b.feature, bin_no, lower_edge, upper_edge, count(x) AS applicants, count(*) FILTER (defaulted = 1) AS defaults,
       round(1000 * defaults / nullif(applicants, 0)) / 10 AS default_rate_pct
FROM bands b
LEFT JOIN {{loan_numbers}} n ON n.feature = b.feature AND x > lower_edge AND x <= upper_edge AND defaulted IN (0, 1)
GROUP BY b.feature, bin_no, lower_edge, upper_edge
