SELECT unnest(['records', 'columns', 'predictive_features', 'numerical_features', 'categorical_features',
               'non_default_count', 'default_count', 'default_rate_pct', 'missing_values', 'duplicate_rows']) AS metric,
       unnest((
           SELECT [count(*), 16, 14, 13, 1, count(*) FILTER (defaulted = 0), count(*) FILTER (defaulted = 1),
                   100 * avg(defaulted) FILTER (defaulted IN (0, 1)),
                   (SELECT count(*) FROM {{loan_numbers}} WHERE raw IS NULL OR isnan(raw))
                       + 2 * count(*) - count(employment_type) - count(defaulted),
                   count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (record_id) FROM loan_history))]
           FROM loan_history
       )) AS loan_history_value,
       unnest((
           SELECT [count(*), 21, 20, 7, 13, count(*) FILTER (defaulted = 0), count(*) FILTER (defaulted = 1),
                   100 * avg(defaulted) FILTER (defaulted IN (0, 1)),
                   (SELECT count(*) - count(text) FROM {{credit_cells}}),
                   count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (case_id) FROM credit_cases))]
           FROM credit_cases
       )) AS credit_cases_value
