-- uses: tier_thresholds
WITH overall AS (
    SELECT metric, round(p50, 9) AS p50, round(p60, 9) AS p60 FROM tier_thresholds WHERE business_type IS NULL
), rescored AS (
    SELECT
        place_id,
        priority_tier,
        CASE
            WHEN coalesce(review_count, 0) < 10 THEN 'LOW'
            WHEN rating >= (SELECT p50 FROM overall WHERE metric = 'rating')
                AND review_count >= (SELECT p60 FROM overall WHERE metric = 'review_count') THEN 'HIGH'
            WHEN rating >= 4.0 THEN 'MEDIUM'
            WHEN rating >= 3.5 AND review_count >= (SELECT p50 FROM overall WHERE metric = 'review_count') THEN 'MEDIUM'
            ELSE 'LOW'
        END AS data_tier
    FROM leads_mart
)
SELECT *, priority_tier <> data_tier AS changed FROM rescored
