-- uses: lead_periods
SELECT
    run_date,
    row_number() OVER (
        PARTITION BY run_date
        ORDER BY list_position(['HIGH', 'MEDIUM', 'LOW'], priority_tier),
            rating DESC NULLS FIRST, review_count DESC NULLS FIRST, place_id NULLS FIRST
    ) AS call_order,
    nullif(name, '') AS name,
    nullif(area, '') AS area,
    nullif(city, '') AS city,
    nullif(business_type, '') AS business_type,
    nullif(phone_clean, '') AS phone,
    rating, review_count, priority_tier,
    nullif(website, '') AS website,
    nullif(google_maps_url, '') AS google_maps_url
FROM unnest([DATE '2025-01-31', DATE '2025-02-28', DATE '2025-03-31']) AS dates(run_date)
JOIN lead_periods ON from_day <= run_date AND run_date < replaced_on
WHERE has_phone
