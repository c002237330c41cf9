SELECT model_name, count(*) AS loan_count,
       count(*) FILTER (defaulted = 0 AND predicted_default = 0) AS tn,
       count(*) FILTER (defaulted = 0 AND predicted_default = 1) AS fp,
       count(*) FILTER (defaulted = 1 AND predicted_default = 0) AS fn,
       count(*) FILTER (defaulted = 1 AND predicted_default = 1) AS tp,
       (tp + tn) / loan_count AS accuracy,
       tp / greatest(tp + fp, 1) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall_score,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
       100 * (fp + fn) / loan_count AS error_rate_pct,
       100 * fn / nullif(fn + tp, 0) AS missed_default_pct,
       100 * fp / nullif(fp + tn, 0) AS false_alarm_pct
FROM {{labelled_scores}}
GROUP BY model_name
