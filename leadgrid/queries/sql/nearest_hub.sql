-- uses: located_leads, located_hubs
WITH nearest AS (
    SELECT DISTINCT ON (place_id) place_id, hub_id, sqrt((l.x - h.x) ** 2 + (l.y - h.y) ** 2) AS distance_m
    FROM located_leads l JOIN located_hubs h ON l.y BETWEEN h.y - 20001 AND h.y + 20001
    WHERE distance_m <= 20000
    ORDER BY place_id, distance_m, hub_id
)
SELECT place_id, hub_id, distance_m, priority_tier FROM located_leads LEFT JOIN nearest USING (place_id) WHERE has_phone
