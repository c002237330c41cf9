SELECT model_name, bin_no, count(*) AS loan_count, avg(estimated_pd) AS mean_pd, avg(defaulted) AS observed_rate
FROM {{labelled_scores}}
GROUP BY model_name, bin_no
