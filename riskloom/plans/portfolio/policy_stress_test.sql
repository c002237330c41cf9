SELECT model_name, policy_name, decision AS from_decision, to_decision, count(*) AS loan_count,
       count(*) FILTER (defaulted IN (0, 1)) AS labelled_count, count(*) FILTER (defaulted = 1) AS defaults
FROM (
    SELECT *, unnest(['strict', 'cautious']) AS policy_name,
           unnest([
               if(estimated_pd < 0.15, 'APPROVE', if(estimated_pd < 0.40, 'MANUAL REVIEW', 'REJECT')),
               if(estimated_pd < 0.10, 'APPROVE', if(estimated_pd <= 0.30, 'MANUAL REVIEW', 'REJECT'))
           ]) AS to_decision
    FROM {{valid_scores}}
)
GROUP BY ALL
