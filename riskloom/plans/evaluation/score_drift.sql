WITH shares AS (
    SELECT model_name, month_start, bin, count(*) AS loan_count, avg(estimated_pd) AS mean_pd,
           (count(*) FILTER (bin_no = bin) + 0.5) / (count(*) + 2.5) AS share
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS bin FROM {{valid_scores}})
    GROUP BY model_name, month_start, bin
)
SELECT model_name, month_start, max(loan_count) AS loan_count, max(mean_pd) AS mean_pd,
       sum((share - earliest) * ln(share / earliest)) AS stability_index
FROM (SELECT *, first(share) OVER (PARTITION BY model_name, bin ORDER BY month_start) AS earliest FROM shares)
GROUP BY model_name, month_start
