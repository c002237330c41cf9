-- Scores are in whole hundredths.
WITH scores AS (
    SELECT model_name, defaulted, round((1 - estimated_pd::VARCHAR::DECIMAL(25, 24)) * 10000)::BIGINT AS score
    FROM {{labelled_scores}}
), ranges AS (
    SELECT model_name, min(score) - 50 * (min(score) = max(score))::INT AS low,
           coalesce(nullif(max(score) - min(score), 0), 100) AS width
    FROM scores
    GROUP BY model_name
), bandwidths AS (
    SELECT model_name, defaulted, stddev_samp(score / 100) * pow(count(*), -0.2) AS bandwidth
    FROM scores
    GROUP BY model_name, defaulted
    HAVING count(DISTINCT score) > 1
), bins AS (
    SELECT ranges.*, defaulted::INT AS defaulted, bin_no::INT AS bin_no
    FROM ranges, range(2) outcomes(defaulted), range(20) numbers(bin_no)
)
SELECT model_name, defaulted, bin_no,
       (20 * low + bin_no * width) / 2000 AS lower_edge,
       (20 * low + (bin_no + 1) * width) / 2000 AS upper_edge,
       count(score) FILTER (least((score - low) * 20 // width, 19) = bin_no) AS loan_count,
       bandwidth,
       avg(exp(-pow((low + (bin_no + 0.5) * width / 20 - score) / 100 / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi())
           AS density
FROM bins LEFT JOIN bandwidths USING (model_name, defaulted) LEFT JOIN scores USING (model_name, defaulted)
GROUP BY model_name, defaulted, bin_no, low, width, bandwidth
