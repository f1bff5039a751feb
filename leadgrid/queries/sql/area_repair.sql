-- uses: located_leads
WITH judged AS (
    SELECT
        place_id, area, x, y,
        coalesce(length(area) >= 3 AND area NOT IN ('Line', 'Road', 'Lane', 'Main', 'Cross', 'Street', 'Extension', 'India'), false)
            AS sound
    FROM located_leads
), nearest AS (
    SELECT DISTINCT ON (l.place_id)
        l.place_id, d.area AS new_area, d.place_id AS donor_place_id, sqrt((l.x - d.x) ** 2 + (l.y - d.y) ** 2) AS distance_m
    FROM judged l JOIN judged d ON l.y BETWEEN d.y - 501 AND d.y + 501
    WHERE NOT l.sound AND d.sound AND distance_m <= 500
    ORDER BY l.place_id, distance_m, d.place_id
)
SELECT place_id, area AS old_area, new_area, donor_place_id, distance_m
FROM judged LEFT JOIN nearest USING (place_id)
WHERE NOT sound
