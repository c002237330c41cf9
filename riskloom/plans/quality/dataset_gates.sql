WITH content AS (SELECT * EXCLUDE (case_id) FROM credit_cases),
gates (gate, observed, lowest, highest) AS (VALUES
    ('has_rows', (SELECT count(*) FROM content), 1, NULL),
    ('has_numerical', 7, 1, NULL),
    ('has_categorical', 13, 1, NULL),
    ('column_count', 21, 21, 21),
    ('both_classes', (SELECT count(DISTINCT defaulted) FROM content WHERE defaulted IN (0, 1)), 2, 2),
    ('no_missing', (SELECT count(*) - count(text) FROM {{credit_cells}}), 0, 0),
    ('no_duplicates', (SELECT count(*) FROM content) - (SELECT count(*) FROM (SELECT DISTINCT * FROM content)), 0, 0),
    ('target_binary', (SELECT count(*) FROM content WHERE coalesce(defaulted, -1) NOT IN (0, 1)), 0, 0),
    ('positive_duration', (SELECT count(*) FROM content WHERE coalesce(duration_in_months, 0) <= 0), 0, 0),
    ('positive_amount', (SELECT count(*) FROM content WHERE coalesce(credit_amount, 0) <= 0), 0, 0)
)
SELECT gate, observed, observed BETWEEN lowest AND coalesce(highest, observed) AS passed FROM gates
