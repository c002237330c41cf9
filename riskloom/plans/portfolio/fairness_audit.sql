SELECT model_name, coalesce(personal_status_sex, 'unknown') AS group_code, count(*) AS loan_count,
       avg(approved) AS approval_rate, approval_rate / nullif(max(overall_rate), 0) AS approval_ratio,
       avg(rejected) FILTER (defaulted = 0) AS repaid_rejected_rate,
       avg(approved) FILTER (defaulted = 1) AS defaulted_approved_rate
FROM (
    SELECT *, (decision = 'APPROVE')::INT AS approved, (decision = 'REJECT')::INT AS rejected,
           avg(approved) OVER (PARTITION BY model_name) AS overall_rate
    FROM {{valid_scores}}
)
GROUP BY model_name, group_code
