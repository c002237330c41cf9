SELECT i.application_id, identity_status,
       CASE identity_status WHEN 'PASS' THEN 'SCORING' WHEN 'FAIL' THEN 'HALTED' ELSE 'REVIEW' END AS route,
       detected_income, income_status, projected_dti, assessment, foir, credit_score, score_band
FROM {{identity_checks}} i
LEFT JOIN (
    SELECT *, 'PASS' AS needed_status
    FROM {{income_verification}}
    JOIN {{debt_analysis}} USING (application_id)
    JOIN {{foir_check}} USING (application_id)
    JOIN {{bureau_attach}} USING (application_id)
) f ON f.application_id = i.application_id AND identity_status = needed_status
