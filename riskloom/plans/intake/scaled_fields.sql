-- The 20 inputs of every valid request, the numerical ones standardised by the credit cases.
SELECT request_id, turn, field_name, text, (number - centre) / deviation AS scaled
FROM {{request_fields}}
JOIN {{model_inputs}} USING (field_name)
SEMI JOIN (SELECT request_id FROM {{validate_requests}} WHERE is_valid) USING (request_id)
LEFT JOIN (
    SELECT field_name, avg(try_cast(text AS DOUBLE)) AS centre,
           coalesce(nullif(stddev_pop(try_cast(text AS DOUBLE)), 0), 1) AS deviation
    FROM {{training_cells}}
    WHERE lowest IS NOT NULL
    GROUP BY field_name
) USING (field_name)
