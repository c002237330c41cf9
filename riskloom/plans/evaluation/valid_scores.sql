-- Every score that is a probability, once, with its month, its probability bin and the standard policy's verdict.
SELECT DISTINCT *,
       date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start,
       CASE WHEN estimated_pd <= 0.2 THEN 1 WHEN estimated_pd <= 0.4 THEN 2 WHEN estimated_pd <= 0.6 THEN 3
            WHEN estimated_pd <= 0.8 THEN 4 ELSE 5 END AS bin_no,
       CASE WHEN estimated_pd < 0.20 THEN 'LOW' WHEN estimated_pd < 0.45 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_tier,
       CASE risk_tier WHEN 'LOW' THEN 'APPROVE' WHEN 'MEDIUM' THEN 'MANUAL REVIEW' ELSE 'REJECT' END AS decision,
       (estimated_pd >= 0.5)::INT AS predicted_default
FROM loan_scores
WHERE estimated_pd BETWEEN 0 AND 1
