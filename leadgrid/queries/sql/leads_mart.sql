-- uses: current_places
SELECT
    * EXCLUDE (load_seq),
    coalesce(left(replace(phone_clean, '+91', ''), 4) NOT IN ('1800', '1860'), false) AS has_phone,
    CASE
        WHEN rating >= 4.2 AND review_count >= 300 THEN 'HIGH'
        WHEN rating >= 4.0 AND review_count >= 10 OR rating >= 3.5 AND review_count >= 50 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS priority_tier
FROM current_places
WHERE business_status <> 'PERMANENTLY_CLOSED'
