-- uses: located_leads
WITH RECURSIVE listings AS (
    SELECT place_id, x, y, phone_clean, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM located_leads
), links AS (
    SELECT a.place_id, b.place_id AS twin
    FROM listings a JOIN listings b ON a.y BETWEEN b.y - 101 AND b.y + 101
    WHERE sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 100
        AND (nullif(a.phone_clean, '') = b.phone_clean OR nullif(a.folded, '') = b.folded)
), reached(origin, place_id) AS (
    SELECT place_id, place_id FROM leads_mart WHERE place_id IS NOT NULL
    UNION
    SELECT origin, twin FROM reached JOIN links USING (place_id) WHERE origin < twin
)
SELECT place_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM reached GROUP BY place_id
