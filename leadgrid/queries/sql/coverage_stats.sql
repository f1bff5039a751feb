-- uses: leads_mart
SELECT
    count(*) AS total_leads,
    count(phone_clean) AS leads_with_phone,
    total_leads - leads_with_phone AS leads_without_phone,
    round(1000 * leads_with_phone / nullif(total_leads, 0)) / 10 AS phone_coverage_pct,
    round(sum(rating::DECIMAL(20, 6) * 100) / count(rating)) / 100 AS avg_rating,
    count(DISTINCT area) AS areas_covered,
    count(DISTINCT business_type) AS business_types_count,
    max(ingested_at) AS last_run_at,
    coalesce(to_json(histogram(business_type))::VARCHAR, '{}') AS leads_by_business_type
FROM leads_mart
