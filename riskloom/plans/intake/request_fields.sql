-- The top-level fields of every well-formed request; of a repeated name the last counts.
SELECT request_id, key AS field_name, type AS json_kind,
       CASE WHEN type = 'VARCHAR' THEN value ->> '$' WHEN type <> 'NULL' THEN value::VARCHAR END AS text,
       CASE WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(text AS DOUBLE) END AS number,
       text IN ('NaN', 'Infinity', '-Infinity') AS is_non_finite
FROM {{request_bodies}}, json_each(body)
QUALIFY row_number() OVER (PARTITION BY request_id, key ORDER BY id DESC) = 1
