SELECT record_id, if(attribution > 0, 'raises', 'lowers') AS direction,
       row_number() OVER (PARTITION BY record_id, attribution > 0 ORDER BY abs(attribution) DESC, feature)::INT
           AS reason_rank,
       feature, attribution
FROM {{linear_attribution}}
WHERE abs(attribution) > 1e-12
QUALIFY reason_rank <= 3
