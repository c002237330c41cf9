SELECT application_id,
       len(payments)::INT AS bureau_loan_count,
       CASE WHEN payments IS NOT NULL THEN coalesce(list_sum(payments), 0) END AS bureau_emi,
       (len(open_loans) - len(payments))::INT AS skipped_entries,
       CASE WHEN bureau_emi IS NOT NULL AND isfinite(existing_emi_monthly) AND existing_emi_monthly >= 0
            THEN greatest(bureau_emi - existing_emi_monthly, 0) END AS undeclared_emi
FROM (
    SELECT *, [loan.emi FOR loan IN open_loans IF isfinite(loan.emi) AND loan.emi >= 0] AS payments
    FROM {{reported_forms}}
)
