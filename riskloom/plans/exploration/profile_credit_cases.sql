WITH cells AS (
    SELECT *, CASE WHEN feature_role = 'numerical' THEN try_cast(text AS DOUBLE) END AS x
    FROM {{credit_cells}}
    WHERE feature_role <> 'target'
), quartiles AS (
    SELECT feature, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75 FROM cells GROUP BY feature
), described AS (
    SELECT feature, feature_role, count(*) - count(text) AS missing_count, count(DISTINCT text) AS distinct_count,
           avg(x) AS mean_value, stddev_samp(x) AS std_value, median(x) AS median_value,
           CASE WHEN max(x) > min(x) THEN skewness(x) END AS skew_value,
           CASE WHEN feature_role = 'numerical'
                THEN count(*) FILTER (x NOT BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25)) END
               AS outlier_count
    FROM cells JOIN quartiles USING (feature)
    GROUP BY feature, feature_role
)
SELECT described.*, CASE WHEN feature_role = 'categorical' THEN coalesce(found, []) END AS codes, top_code, top_count
FROM described LEFT JOIN (
    SELECT feature, list(code ORDER BY code) AS found, first(code ORDER BY row_count DESC, code) AS top_code,
           max(row_count) AS top_count
    FROM {{category_default_rates}}
    GROUP BY feature
) USING (feature)
