SELECT loan_id, model_name,
       CASE WHEN s.estimated_pd IS NULL THEN 'missing'
            WHEN NOT isfinite(s.estimated_pd) THEN 'not_finite'
            WHEN v.estimated_pd IS NULL THEN 'out_of_range' END AS pd_error,
       round((1 - v.estimated_pd::VARCHAR::DECIMAL(25, 24)) * 100, 4)::DOUBLE AS risk_score,
       risk_tier, decision, predicted_default, s.defaulted
FROM (SELECT DISTINCT * FROM loan_scores) s LEFT JOIN {{valid_scores}} v USING (loan_id, model_name)
