-- Every cell of the credit table but its id, as text, with its column's role and its row's outcome.
SELECT feature, text, outcome,
       CASE WHEN turn IS NULL THEN 'target' WHEN lowest IS NULL THEN 'categorical' ELSE 'numerical' END AS feature_role
FROM (
    SELECT *
    FROM (SELECT defaulted AS outcome, COLUMNS(* EXCLUDE (case_id))::VARCHAR FROM credit_cases)
    UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (outcome))))
) LEFT JOIN {{model_inputs}} ON field_name = feature
