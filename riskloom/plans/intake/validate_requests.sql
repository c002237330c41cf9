WITH judged AS (
    SELECT request_id, body IS NULL AS is_malformed,
           field_name || ':' || CASE WHEN text IS NULL THEN 'missing'
                                     WHEN lowest IS NULL THEN CASE WHEN code IS NULL THEN 'unknown_code' END
                                     WHEN is_non_finite THEN 'not_finite'
                                     WHEN number IS NULL THEN 'not_numeric'
                                     WHEN number NOT BETWEEN lowest AND highest THEN 'out_of_range' END AS violation
    FROM (SELECT *, unnest((SELECT list(field_name) FROM {{model_inputs}})) AS field_name FROM {{request_bodies}})
    JOIN {{model_inputs}} USING (field_name)
    LEFT JOIN {{request_fields}} USING (request_id, field_name)
    LEFT JOIN category_codes ON feature = field_name AND code = CASE WHEN json_kind = 'VARCHAR' THEN text END
), gathered AS (
    SELECT request_id,
           CASE WHEN is_malformed THEN ['payload:malformed']
                ELSE coalesce(list(violation ORDER BY violation) FILTER (violation IS NOT NULL), []) END AS errors
    FROM judged
    GROUP BY request_id, is_malformed
)
SELECT request_id, len(errors) = 0 AS is_valid, len(errors)::INT AS error_count, errors FROM gathered
