-- ROC-AUC from the rank sum of the defaults, and average precision as the mean precision at their scores.
SELECT model_name, count(*) FILTER (defaulted = 1) AS defaults, count(*) FILTER (defaulted = 0) AS non_defaults,
       (sum(mean_rank) FILTER (defaulted = 1) - defaults * (defaults + 1) / 2) / nullif(defaults * non_defaults, 0)
           AS roc_auc,
       avg(precision_here) FILTER (defaulted = 1) AS average_precision
FROM (
    SELECT model_name, defaulted, (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank,
           avg(defaulted) OVER (PARTITION BY model_name ORDER BY estimated_pd DESC) AS precision_here
    FROM {{labelled_scores}}
    WINDOW upward AS (PARTITION BY model_name ORDER BY estimated_pd)
)
GROUP BY model_name
