SELECT application_id, report_id, credit_score, active_loans, credit_cards, credit_utilization_ratio,
       late_payment_count, previous_defaults, credit_history_length_months, recent_credit_enquiries,
       CASE WHEN report_id IS NULL THEN 'No Report'
            WHEN credit_score IS NULL OR credit_score NOT BETWEEN 300 AND 900 THEN 'No Score'
            WHEN credit_score < 600 THEN 'Poor'
            WHEN credit_score < 650 THEN 'Fair'
            WHEN credit_score < 700 THEN 'Good'
            WHEN credit_score < 750 THEN 'Very Good'
            ELSE 'Excellent' END AS score_band
FROM {{reported_forms}}
