WITH members AS (
    SELECT feature, x, unnest(['all', CASE defaulted WHEN 0 THEN 'repaid' WHEN 1 THEN 'defaulted' END]) AS cohort
    FROM {{loan_numbers}}
    WHERE x IS NOT NULL
), boxes AS (
    SELECT feature, cohort, list(x) AS xs, count(*) AS value_count,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q75
    FROM members
    WHERE cohort IS NOT NULL
    GROUP BY feature, cohort
), whiskers AS (
    SELECT *,
           least(q25, list_min([x FOR x IN xs IF x >= q25 - 1.5 * (q75 - q25) - 1e-9])) AS whisker_low,
           greatest(q75, list_max([x FOR x IN xs IF x <= q75 + 1.5 * (q75 - q25) + 1e-9])) AS whisker_high
    FROM boxes
)
SELECT * EXCLUDE (xs), len([x FOR x IN xs IF x < whisker_low OR x > whisker_high]) AS flier_count FROM whiskers
