SELECT feature, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_value, q75 - q25 AS iqr, CASE WHEN max(x) > min(x) THEN skewness(x) END AS skew_value
FROM {{loan_numbers}}
GROUP BY feature
