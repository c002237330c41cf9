-- Every numerical cell of the lending table: raw as it is, and x only if it is finite.
SELECT record_id, defaulted, feature, raw, CASE WHEN isfinite(raw) THEN raw END AS x
FROM (
    SELECT record_id, defaulted, COLUMNS(* EXCLUDE (record_id, applicant_id, employment_type, defaulted))::DOUBLE
    FROM loan_history
) UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (record_id, defaulted))))
