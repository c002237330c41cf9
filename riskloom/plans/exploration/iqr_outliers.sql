SELECT feature, q25, q75, iqr, q25 - 1.5 * iqr AS lower_fence, q75 + 1.5 * iqr AS upper_fence,
       count(*) FILTER (x < q25 - 1.5 * iqr - 1e-9) AS below_count,
       count(*) FILTER (x > q75 + 1.5 * iqr + 1e-9) AS above_count,
       below_count + above_count AS outlier_count
FROM {{loan_numbers}} JOIN {{numeric_summary}} USING (feature)
GROUP BY feature, q25, q75, iqr
