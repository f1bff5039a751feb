-- uses: located_leads
WITH RECURSIVE near AS (
    SELECT a.place_id, b.place_id AS neighbour, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance
    FROM located_leads a JOIN located_leads b ON a.y BETWEEN b.y - 251 AND b.y + 251
    WHERE distance <= 250
), cores AS (
    SELECT place_id FROM near GROUP BY place_id HAVING count(*) >= 10
), near_core AS (
    FROM near WHERE neighbour IN (FROM cores)
), reached(origin, place_id) AS (
    SELECT place_id, place_id FROM near_core GROUP BY place_id HAVING min(neighbour) = place_id
    UNION
    SELECT origin, neighbour FROM reached JOIN near_core USING (place_id) WHERE origin < neighbour
), members AS (
    SELECT near_core.place_id, first(origin ORDER BY distance, neighbour, origin) AS hotspot_id
    FROM near_core JOIN reached ON reached.place_id = neighbour
    GROUP BY 1
)
SELECT
    place_id,
    place_id IN (FROM cores) AS is_core,
    hotspot_id,
    nullif(count(hotspot_id) OVER (PARTITION BY hotspot_id), 0) AS hotspot_size
FROM located_leads LEFT JOIN members USING (place_id)
