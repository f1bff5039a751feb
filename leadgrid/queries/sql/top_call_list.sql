-- uses: ranked_calls
SELECT call_order, place_id, name, area, city, business_type, phone, rating, review_count, priority_tier
FROM ranked_calls
WHERE call_order <= 100
