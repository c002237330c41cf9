WITH numbers AS (SELECT * FROM {{loan_numbers}} WHERE x IS NOT NULL),
ranges AS (
    SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM numbers
    GROUP BY feature
), binned AS (
    SELECT feature, least(floor(15 * (x - lo) / (hi - lo)), 14)::INT AS bin_no, count(*) AS n
    FROM numbers JOIN ranges USING (feature)
    GROUP BY ALL
)
SELECT feature, bin_no, lo + bin_no * (hi - lo) / 15 AS lower_edge, lo + (bin_no + 1) * (hi - lo) / 15 AS upper_edge,
       coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(15))::INT AS bin_no FROM ranges) LEFT JOIN binned USING (feature, bin_no)
