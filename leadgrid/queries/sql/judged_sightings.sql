-- uses: distinct_sightings
SELECT
    * EXCLUDE (segments),
    trim(segments[-4 - (trim(segments[-4], ' ') IN ('Line', 'Road', 'Lane', 'Main', 'Cross', 'Street', 'Extension'))::INT], ' ') AS area,
    trim(segments[-3], ' ') AS city,
    coalesce(business_status <> 'PERMANENTLY_CLOSED', false) AS is_open,
    replace(phone, ' ', '') AS phone_clean,
    coalesce(left(replace(phone_clean, '+91', ''), 4) NOT IN ('1800', '1860'), false) AS has_phone,
    CASE
        WHEN rating >= 4.2 AND review_count >= 300 THEN 'HIGH'
        WHEN rating >= 4.0 AND review_count >= 10 OR rating >= 3.5 AND review_count >= 50 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS priority_tier
FROM (SELECT *, string_split(',,,,' || address, ',') AS segments FROM distinct_sightings)
