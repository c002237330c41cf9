-- Current forms with the registry entry of their tax id, if that is well-formed.
WITH entries AS MATERIALIZED (
    SELECT DISTINCT pan_number AS registered_pan, registered_name, registered_dob FROM pan_registry
)
SELECT f.*, registered_pan IS NOT NULL AS is_registered, registered_name, registered_dob
FROM (
    SELECT *,
           nullif(regexp_extract(pan_number, '^[\t-\r\x85\pZ]*([A-Z]{5}[0-9]{4}[A-Z])[\t-\r\x85\pZ]*$', 1), '') AS pan
    FROM {{current_forms}}
) f
LEFT JOIN entries ON registered_pan = pan
