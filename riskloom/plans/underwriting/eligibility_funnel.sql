SELECT date_trunc('month', make_timestamp(epoch_us(submitted_at)))::DATE AS month_start,
       count(*) AS submitted,
       count(*) FILTER (route = 'HALTED') AS halted,
       count(*) FILTER (route = 'REVIEW') AS in_review,
       count(*) FILTER (route = 'SCORING') AS eligible,
       count(*) FILTER (income_status = 'PASS') AS income_verified,
       count(*) FILTER (income_status = 'PASS' AND assessment IN ('LOW_DEBT', 'MODERATE_DEBT')) AS affordable,
       100 * eligible / submitted AS eligible_pct
FROM {{current_forms}} JOIN {{application_workflow}} USING (application_id)
GROUP BY month_start
