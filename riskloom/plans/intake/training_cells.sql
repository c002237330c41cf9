-- Every feature value of the complete, labelled credit cases, as text.
SELECT * FROM (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (case_id, defaulted))::VARCHAR
        FROM credit_cases
        WHERE defaulted IN (0, 1) AND COLUMNS(*) IS NOT NULL
    ) ON COLUMNS(*) INTO NAME field_name VALUE text
) JOIN {{model_inputs}} USING (field_name)
