SELECT *, 100 * loan_count / sum(loan_count) OVER (PARTITION BY model_name, score_date) AS share_pct
FROM (
    SELECT model_name, make_timestamp(epoch_us(s.scored_at))::DATE AS score_date,
           coalesce(v.decision, 'INVALID') AS decision, count(DISTINCT loan_id) AS loan_count
    FROM loan_scores s LEFT JOIN {{valid_scores}} v USING (loan_id, model_name)
    GROUP BY ALL
)
