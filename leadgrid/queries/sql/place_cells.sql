-- uses: located_leads
SELECT
    place_id,
    cell_id,
    16 + 691.5 * r / 111000 AS center_lat,
    82 + 461 * sqrt(3) * (q + r / 2) / 107000 AS center_lng,
    to_centre AS distance_m
FROM leads_mart LEFT JOIN located_leads USING (place_id)
