-- The inner rounding settles floating-point noise, so that true halves round away from zero.
SELECT feature,
       round(round(100 * avg(x) FILTER (defaulted = 0), 7)) / 100 AS mean_repaid,
       round(round(100 * avg(x) FILTER (defaulted = 1), 7)) / 100 AS mean_defaulted,
       round(round(100 * median(x) FILTER (defaulted = 0), 7)) / 100 AS median_repaid,
       round(round(100 * median(x) FILTER (defaulted = 1), 7)) / 100 AS median_defaulted,
       round(round(1000 * (mean_defaulted - mean_repaid) / nullif(abs(mean_repaid), 0), 7)) / 10 AS mean_diff_pct
FROM {{loan_numbers}}
GROUP BY feature
