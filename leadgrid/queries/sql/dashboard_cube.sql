-- uses: leads_mart
SELECT
    grouping(area, business_type, priority_tier)::INT AS rollup_level,
    area, business_type, priority_tier,
    count(*) AS total_leads,
    count(*) FILTER (has_phone) AS callable_leads,
    count(DISTINCT phone_clean) FILTER (has_phone) AS distinct_phones,
    avg(rating) AS avg_rating
FROM leads_mart
GROUP BY CUBE (area, business_type, priority_tier)
HAVING total_leads > 0
