WITH flags AS (
    SELECT application_id, 1 AS turn, 'PAN' AS check_name, pan_verified AS ok FROM {{pan_verification}}
    UNION ALL SELECT application_id, 2, 'KYC', kyc_verified FROM {{kyc_attach}}
    UNION ALL SELECT application_id, 3, 'MOBILE', mobile_verified FROM {{mobile_verification}}
), dates AS (
    SELECT application_id, date_of_birth, unnest([7, 8]) AS turn, unnest(['DOB_PAN', 'DOB_KYC']) AS check_name,
           unnest([registered_dob, dob_from_kyc]) AS other_date
    FROM {{registered_forms}} JOIN {{kyc_attach}} USING (application_id)
), checks AS (
    SELECT application_id, turn, check_name,
           CASE WHEN ok IS NULL THEN '_PENDING' WHEN NOT ok THEN '_FAILED' END AS flaw
    FROM flags
    UNION ALL
    SELECT application_id, 3 + list_position(['PAN', 'KYC', 'BANK'], name_source), 'NAME_' || name_source,
           CASE WHEN NOT is_consistent THEN '_MISMATCH' END
    FROM {{name_consistency}}
    UNION ALL
    SELECT application_id, turn, check_name,
           CASE WHEN regexp_replace(date_of_birth, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') IS DISTINCT FROM
                     regexp_replace(other_date, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') THEN '_MISMATCH' END
    FROM dates
    WHERE other_date <> ''
), gathered AS (
    SELECT application_id,
           list(check_name ORDER BY turn) AS checks_performed,
           coalesce(list(check_name || flaw ORDER BY turn) FILTER (flaw IS NOT NULL), []) AS issues,
           count(flaw)::INT AS issue_count,
           bool_or(turn <= 2 AND flaw = '_FAILED') AS document_failed
    FROM checks
    GROUP BY application_id
)
SELECT application_id,
       CASE WHEN document_failed OR issue_count > 2 THEN 'FAIL'
            WHEN issue_count > 0 THEN 'MANUAL_REVIEW'
            ELSE 'PASS' END AS identity_status,
       checks_performed, issues, issue_count,
       concat(CASE WHEN document_failed THEN 'Halted because an identity document was not accepted: '
                   WHEN issue_count > 2 THEN 'Halted because too many records disagree: '
                   WHEN issue_count > 0 THEN 'An officer should look into: '
                   ELSE 'Identity confirmed by every check' END, array_to_string(issues, ', '), '.') AS remarks
FROM gathered
