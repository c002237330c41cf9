WITH words AS (
    SELECT DISTINCT txn_id, description, regexp_extract_all(description, '[A-Za-z0-9]+|[^A-Za-z0-9]+') AS pieces
    FROM bank_transactions
), runs AS (
    SELECT txn_id, description,
           len([p FOR p IN pieces IF regexp_full_match(p, '[A-Za-z]{5}[0-9]{4}[A-Za-z]')]) AS tax_ids,
           regexp_extract_all(array_to_string(
               [CASE WHEN regexp_full_match(p, '[A-Za-z]{5}[0-9]{4}[A-Za-z]') THEN 'XXXXX' || right(p, 5) ELSE p END
                FOR p IN pieces], ''), '[0-9]+|[^0-9]+') AS parts
    FROM words
)
SELECT txn_id,
       coalesce(array_to_string(
           [CASE WHEN regexp_full_match(p, '[0-9]{12}') THEN repeat('X', 12)
                 WHEN regexp_full_match(p, '[0-9]{10,}') THEN repeat('X', length(p) - 4) || right(p, 4)
                 ELSE p END FOR p IN parts], ''), description) AS redacted,
       (coalesce(tax_ids, 0) + coalesce(len(regexp_extract_all(description, '[0-9]{10,}')), 0))::INT AS masked_count
FROM runs
