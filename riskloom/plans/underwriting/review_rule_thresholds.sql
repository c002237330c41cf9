WITH rules(measure, rule_cutoff) AS (VALUES ('difference_pct', 30::DOUBLE), ('projected_dti', 0.6), ('foir', 0.6)),
measured AS (
    SELECT defaulted, unnest(['difference_pct', 'projected_dti', 'foir']) AS measure,
           unnest([difference_pct, projected_dti, foir]) AS value
    FROM {{current_forms}}
    JOIN {{identity_checks}} USING (application_id)
    JOIN {{income_verification}} USING (application_id)
    JOIN {{debt_analysis}} USING (application_id)
    JOIN {{foir_check}} USING (application_id)
    WHERE identity_status = 'PASS' AND defaulted IN (0, 1)
), totals AS (
    SELECT measure, count(value) AS application_count, count(value) FILTER (defaulted = 1) AS defaults,
           avg((value > rule_cutoff)::INT) FILTER (defaulted = 1)
               - avg((value > rule_cutoff)::INT) FILTER (defaulted = 0) AS rule_separation
    FROM rules LEFT JOIN measured USING (measure)
    GROUP BY measure
), cuts AS (
    SELECT measure, value, count(*) OVER up_to AS below, sum(defaulted) OVER up_to AS defaults_below
    FROM measured
    WHERE value IS NOT NULL
    WINDOW up_to AS (PARTITION BY measure ORDER BY value)
), best AS (
    SELECT cuts.*, (below - defaults_below) * defaults - defaults_below * (application_count - defaults) AS gap
    FROM cuts JOIN totals USING (measure)
    WHERE rule_separation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY measure ORDER BY gap DESC, value) = 1
)
SELECT measure, application_count, defaults, value AS best_cutoff,
       gap / (defaults * (application_count - defaults)) AS best_separation,
       defaults_below / below AS default_rate_below,
       (defaults - defaults_below) / nullif(application_count - below, 0) AS default_rate_above,
       rule_separation
FROM totals LEFT JOIN best USING (measure)
