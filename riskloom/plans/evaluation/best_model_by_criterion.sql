SELECT criterion, model_name, metric_value,
       row_number() OVER (
           PARTITION BY criterion ORDER BY if(criterion = 'brier', metric_value, -metric_value), model_name
       )::INT AS model_rank,
       model_rank = 1 AS is_best
FROM (
    SELECT model_name,
           unnest(['roc_auc', 'average_precision', 'recall', 'precision', 'f1', 'accuracy', 'brier']) AS criterion,
           unnest([roc_auc, average_precision, recall_score, precision_score, f1_score, accuracy, brier_score])
               AS metric_value
    FROM {{ranking_metrics}}
    JOIN {{confusion_metrics}} USING (model_name)
    JOIN {{calibration_summary}} USING (model_name)
    WHERE roc_auc IS NOT NULL
)
