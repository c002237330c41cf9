-- Current forms with the latest credit report pulled by the time they were submitted.
SELECT f.*, r.* EXCLUDE (applicant_id)
FROM {{current_forms}} f
ASOF LEFT JOIN (
    SELECT * FROM bureau_reports
    QUALIFY row_number() OVER (PARTITION BY applicant_id, pulled_at ORDER BY report_id DESC) = 1
) r ON f.applicant_id = r.applicant_id AND f.submitted_at >= r.pulled_at
