WITH points AS (
    SELECT model_name, row_number() OVER downward AS point_no, estimated_pd AS threshold,
           (sum(sum(defaulted)) OVER downward)::BIGINT AS tp, (sum(sum(1 - defaulted)) OVER downward)::BIGINT AS fp
    FROM {{labelled_scores}}
    GROUP BY model_name, estimated_pd
    WINDOW downward AS (PARTITION BY model_name ORDER BY estimated_pd DESC)
)
SELECT *, tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS true_positive_rate,
       fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS false_positive_rate,
       tp / (tp + fp) AS precision_score
FROM points
