WITH scores AS {{valid_scores}},
tiers AS (
    SELECT model_name, count(*) AS model_loans, unnest(['LOW', 'MEDIUM', 'HIGH']) AS risk_tier,
           unnest(['APPROVE', 'MANUAL REVIEW', 'REJECT']) AS decision
    FROM scores
    GROUP BY model_name
)
SELECT model_name, risk_tier, decision, count(loan_id) AS loan_count, 100 * loan_count / model_loans AS share_pct,
       count(*) FILTER (defaulted IN (0, 1)) AS labelled_count, count(*) FILTER (defaulted = 1) AS defaults,
       100 * defaults / greatest(labelled_count, 1) AS observed_default_pct,
       coalesce(100 * avg(estimated_pd), 0) AS avg_pd_pct,
       coalesce(avg((1 - estimated_pd) * 100), 0) AS avg_risk_score
FROM tiers LEFT JOIN scores USING (model_name, risk_tier, decision)
GROUP BY model_name, risk_tier, decision, model_loans
