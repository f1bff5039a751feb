-- uses: leads_mart
WITH metrics AS (
    SELECT business_type, 'rating' AS metric, rating AS value FROM leads_mart
    UNION ALL SELECT business_type, 'review_count', review_count FROM leads_mart
    UNION ALL VALUES (NULL, 'rating', NULL), (NULL, 'review_count', NULL)
)
SELECT
    business_type,
    metric,
    count(value) AS value_count,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.6) AS p60
FROM metrics
GROUP BY GROUPING SETS ((business_type, metric), (metric))
HAVING business_type IS NOT NULL OR grouping(business_type) = 1
