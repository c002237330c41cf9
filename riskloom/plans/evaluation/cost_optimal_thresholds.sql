WITH candidates AS (
    SELECT model_name, threshold, fp AS false_alarms, max(tp) OVER (PARTITION BY model_name) - tp AS missed_defaults
    FROM {{roc_pr_curves}}
    UNION ALL
    SELECT model_name, NULL, 0, defaults FROM {{ranking_metrics}}
)
SELECT model_name, cost_ratio, cost_ratio * missed_defaults + false_alarms AS total_cost, false_alarms,
       missed_defaults, threshold
FROM (SELECT *, unnest([1, 2, 5, 10]) AS cost_ratio FROM candidates)
QUALIFY row_number() OVER (PARTITION BY model_name, cost_ratio ORDER BY total_cost, threshold DESC NULLS FIRST) = 1
