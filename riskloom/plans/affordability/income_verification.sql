WITH compared AS (
    SELECT application_id, monthly_income_declared AS declared, avg_monthly_credits AS detected_income,
           CASE WHEN isfinite(declared) AND declared > 0
                THEN round(10000 * abs(declared - detected_income) / declared + 1e-9) / 100 END AS difference_pct
    FROM {{current_forms}} LEFT JOIN {{bank_statement_summary}} USING (account_id)
)
SELECT application_id, detected_income, difference_pct,
       CASE WHEN detected_income IS NULL THEN 'MANUAL_REVIEW'
            WHEN difference_pct IS NULL THEN 'INVALID'
            WHEN difference_pct <= 10 THEN 'PASS'
            WHEN difference_pct <= 30 THEN 'MANUAL_REVIEW'
            ELSE 'FAIL' END AS income_status,
       CASE WHEN detected_income IS NULL THEN 'There are no bank transactions to compare the declared income with.'
            WHEN difference_pct IS NULL
            THEN format('The form gives no usable income; the account shows {:,.2f}.', detected_income)
            ELSE format('The form says {:,.2f} a month and the account shows {:,.2f}: a gap of {:,.2f}%, {}.',
                        declared, detected_income, difference_pct,
                        CASE income_status WHEN 'PASS' THEN 'close enough to accept'
                                           WHEN 'FAIL' THEN 'too wide to trust the form'
                                           ELSE 'wide enough for an officer to look into' END) END AS remarks
FROM compared
