SELECT field_name,
       count(*) FILTER (json_kind = 'NULL') AS null_count,
       count(*) FILTER (number IS NOT NULL OR is_non_finite) AS numeric_count,
       count(text) - numeric_count AS other_count,
       CASE WHEN other_count > 0 THEN 'categorical' WHEN numeric_count > 0 THEN 'numerical' ELSE 'empty' END
           AS inferred_role,
       CASE WHEN turn IS NULL THEN 'undeclared' WHEN lowest IS NULL THEN 'categorical' ELSE 'numerical' END
           AS declared_role,
       inferred_role <> declared_role AS is_mismatch
FROM {{request_fields}} FULL JOIN {{model_inputs}} USING (field_name)
GROUP BY field_name, turn, lowest
