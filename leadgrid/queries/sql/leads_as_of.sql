-- uses: lead_periods
SELECT place_id, sighting_id, name, area, city, business_type, phone_clean, rating, review_count, has_phone, priority_tier
FROM lead_periods
WHERE from_day <= DATE '2025-02-28' AND DATE '2025-02-28' < replaced_on
