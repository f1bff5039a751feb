-- uses: territory_edges
WITH boxes AS (
    SELECT
        territory_id,
        (min(lng1) - 82) * 107000 / (461 * sqrt(3)) AS west,
        (max(lng1) - 82) * 107000 / (461 * sqrt(3)) AS east,
        unnest(range(((min(lat1) - 16) * 111000 / 691.5)::INT - 1, ((max(lat1) - 16) * 111000 / 691.5)::INT + 2)) AS r
    FROM territory_edges
    GROUP BY territory_id
), candidates AS (
    SELECT
        territory_id,
        q || '_' || r AS cell_id,
        16 + 691.5 * r / 111000 AS lat,
        82 + 461 * sqrt(3) * (q + r / 2) / 107000 AS lng
    FROM (SELECT *, unnest(range((west - r / 2)::INT - 1, (east - r / 2)::INT + 2)) AS q FROM boxes)
)
SELECT territory_id, cell_id, lat, lng
FROM candidates JOIN territory_edges USING (territory_id)
WHERE (lat1 > lat) <> (lat2 > lat) AND lng < lng1 + (lat - lat1) * (lng2 - lng1) / nullif(lat2 - lat1, 0)
GROUP BY ALL
HAVING count(*) % 2 = 1
