SELECT model_name, gate, loan_count, violations, violations = 0 AS passed
FROM (
    UNPIVOT (
        SELECT model_name, count(DISTINCT loan_id) AS loan_count, count(*) - loan_count AS no_copies,
               count(DISTINCT loan_id) FILTER (estimated_pd IS NULL) AS pd_present,
               count(DISTINCT loan_id) FILTER (NOT isfinite(estimated_pd)) AS pd_finite,
               count(DISTINCT loan_id) FILTER (isfinite(estimated_pd) AND estimated_pd NOT BETWEEN 0 AND 1)
                   AS pd_in_range,
               count(DISTINCT loan_id) FILTER (defaulted IS NULL) AS outcome_present,
               count(DISTINCT loan_id) FILTER (defaulted NOT IN (0, 1)) AS outcome_binary
        FROM loan_scores
        GROUP BY model_name
    ) ON COLUMNS(* EXCLUDE (model_name, loan_count)) INTO NAME gate VALUE violations
)
