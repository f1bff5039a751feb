-- uses: leads_mart
SELECT
    area,
    business_type,
    count(*) AS total_leads,
    count(phone_clean) AS leads_with_phone,
    total_leads - leads_with_phone AS leads_without_phone,
    round(1000 * leads_with_phone / nullif(total_leads, 0)) / 10 AS phone_coverage_pct,
    round(sum(rating::DECIMAL(20, 6) * 100) / count(rating)) / 100 AS avg_rating,
    round(sum(review_count) / count(review_count)) AS avg_review_count
FROM leads_mart
GROUP BY 1, 2
