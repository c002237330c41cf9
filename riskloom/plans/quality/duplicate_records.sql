SELECT applicant_id, row_count, first_record_id, distinct_records,
       row_count - distinct_records AS duplicate_rows, distinct_records > 1 AS is_conflicting
FROM (SELECT applicant_id, count(*) AS row_count, min(record_id) AS first_record_id FROM loan_history GROUP BY ALL)
JOIN (
    SELECT applicant_id, count(*) AS distinct_records
    FROM (SELECT DISTINCT * EXCLUDE (record_id) FROM loan_history)
    GROUP BY ALL
) USING (applicant_id)
WHERE row_count > 1
