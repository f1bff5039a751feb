WITH points AS (
    SELECT hub_id, coalesce(rings, 1) AS rings, (lng - 82) * 107000 AS x, (lat - 16) * 111000 AS y
    FROM hubs
    WHERE abs(lat) <= 90 AND abs(lng) <= 180
), candidates AS (
    SELECT
        points.*,
        (y / 691.5)::BIGINT + dr AS r,
        (x / (461 * sqrt(3)) - r / 2)::BIGINT + dq AS q,
        sqrt((x - 461 * sqrt(3) * (q + r / 2)) ** 2 + (y - 691.5 * r) ** 2) AS to_centre
    FROM points, range(-1, 2) AS across(dq), range(-1, 2) AS along(dr)
)
SELECT DISTINCT ON (hub_id) *, q || '_' || r AS cell_id FROM candidates ORDER BY hub_id, to_centre, q, r
