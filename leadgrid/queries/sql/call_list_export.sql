-- uses: ranked_calls
SELECT
    call_order,
    nullif(name, '') AS name,
    nullif(area, '') AS area,
    nullif(city, '') AS city,
    nullif(business_type, '') AS business_type,
    nullif(phone_clean, '') AS phone,
    rating, review_count, priority_tier,
    nullif(website, '') AS website,
    nullif(google_maps_url, '') AS google_maps_url
FROM ranked_calls
