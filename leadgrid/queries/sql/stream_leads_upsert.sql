-- uses: lead_periods
SELECT place_id, sighting_id, name, area, city, business_type, phone_clean, business_status, has_phone, priority_tier, fetched_at
FROM lead_periods
WHERE isinf(replaced_on)
