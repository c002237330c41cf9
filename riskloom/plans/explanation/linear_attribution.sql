SELECT record_id, feature, x AS feature_value, coefficient * (x - avg(x) OVER (PARTITION BY feature)) AS attribution,
       5 + 8 * avg(coefficient * x) OVER () AS base_value
FROM {{scorecard_terms}}
