-- uses: ranked_calls
SELECT
    phone,
    first(place_id ORDER BY call_order) AS place_id,
    first(name ORDER BY call_order) AS name,
    first(priority_tier ORDER BY call_order) AS priority_tier,
    count(*) AS outlets,
    count(DISTINCT city) AS cities,
    sum(coalesce(review_count, 0))::BIGINT AS total_reviews
FROM ranked_calls
WHERE phone <> ''
GROUP BY phone
