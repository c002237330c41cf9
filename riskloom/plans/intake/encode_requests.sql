WITH positions AS (
    SELECT field_name, text, (6 + row_number() OVER (ORDER BY turn, text))::INT AS place
    FROM (SELECT DISTINCT turn, field_name, text FROM {{training_cells}} WHERE lowest IS NULL)
)
SELECT request_id,
       max(scaled) FILTER (turn = 2) AS duration_in_months,
       max(scaled) FILTER (turn = 5) AS credit_amount,
       max(scaled) FILTER (turn = 8) AS installment_rate_pct_disposable_income,
       max(scaled) FILTER (turn = 11) AS present_residence_since,
       max(scaled) FILTER (turn = 13) AS age_years,
       max(scaled) FILTER (turn = 16) AS existing_credits_count,
       max(scaled) FILTER (turn = 18) AS people_liable_maintenance,
       coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS hot_positions,
       (13 - count(place))::INT AS unseen_count,
       (SELECT 7 + count(*) FROM positions)::INT AS feature_width
FROM {{scaled_fields}} LEFT JOIN positions USING (field_name, text)
GROUP BY request_id
