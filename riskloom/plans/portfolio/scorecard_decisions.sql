SELECT record_id, round(p, 6) AS estimated_pd, round((1 - p) * 100, 4) AS risk_score,
       CASE WHEN p < 0.20 THEN 'LOW' WHEN p < 0.45 THEN 'MEDIUM' WHEN p <= 1 THEN 'HIGH' END AS risk_tier,
       CASE WHEN p < 0.20 THEN 'APPROVE' WHEN p < 0.45 THEN 'MANUAL REVIEW' WHEN p <= 1 THEN 'REJECT' END AS decision
FROM loan_history
LEFT JOIN (
    SELECT record_id, 1 / (1 + exp(least(-5 - sum(coefficient * x), 700))) AS p FROM {{scorecard_terms}} GROUP BY ALL
) USING (record_id)
