SELECT feature, text AS code, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share_pct,
       count(*) FILTER (outcome IN (0, 1)) AS labelled_count, count(*) FILTER (outcome = 1) AS defaults,
       100 * defaults / nullif(labelled_count, 0) AS default_rate_pct
FROM {{credit_cells}}
WHERE feature_role = 'categorical' AND text IS NOT NULL
GROUP BY feature, text
