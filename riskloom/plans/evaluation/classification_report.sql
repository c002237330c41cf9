WITH matrices AS {{confusion_metrics}},
classes AS (
    SELECT model_name, 'default' AS report_line, precision_score, recall_score, f1_score, tp + fn AS support_count
    FROM matrices
    UNION ALL
    SELECT model_name, 'non_default', tn / greatest(tn + fn, 1), tn / greatest(tn + fp, 1),
           2 * tn / greatest(2 * tn + fp + fn, 1), tn + fp
    FROM matrices
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, accuracy, loan_count FROM matrices
UNION ALL
SELECT model_name, 'macro_avg', avg(COLUMNS('_score$')), sum(support_count)::BIGINT FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', sum(COLUMNS('_score$') * support_count) / sum(support_count),
       sum(support_count)::BIGINT
FROM classes
GROUP BY model_name
