SELECT field_name AS feature, date_trunc('month', make_timestamp(epoch_us(requested_at)))::DATE AS month_start,
       count(*) AS request_count, avg(scaled) AS scaled_mean, stddev_pop(scaled) AS scaled_std
FROM {{scaled_fields}} JOIN {{request_bodies}} USING (request_id)
WHERE scaled IS NOT NULL
GROUP BY ALL
