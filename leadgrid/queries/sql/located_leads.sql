-- uses: leads_mart
WITH points AS (
    SELECT *, (longitude - 82) * 107000 AS x, (latitude - 16) * 111000 AS y
    FROM leads_mart
    WHERE place_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude, longitude) <> (0, 0)
), candidates AS (
    SELECT
        points.*,
        (y / 691.5)::BIGINT + dr AS r,
        (x / (461 * sqrt(3)) - r / 2)::BIGINT + dq AS q,
        sqrt((x - 461 * sqrt(3) * (q + r / 2)) ** 2 + (y - 691.5 * r) ** 2) AS to_centre
    FROM points, range(-1, 2) AS across(dq), range(-1, 2) AS along(dr)
)
SELECT DISTINCT ON (place_id) *, q || '_' || r AS cell_id FROM candidates ORDER BY place_id, to_centre, q, r
