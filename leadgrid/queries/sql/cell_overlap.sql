WITH cells AS (
    SELECT cell_id, split_part(cell_id, '_', 1)::BIGINT AS q, split_part(cell_id, '_', 2)::BIGINT AS r, list(DISTINCT place_id) AS places
    FROM sightings
    WHERE place_id IS NOT NULL
    GROUP BY cell_id
), pairs AS MATERIALIZED (
    SELECT a.cell_id AS cell_a, b.cell_id AS cell_b, a.places AS in_a, b.places AS in_b
    FROM cells a JOIN cells b ON a.q BETWEEN b.q - 1 AND b.q + 1
    WHERE cell_a < cell_b AND abs(a.q - b.q) + abs(a.r - b.r) + abs(a.q + a.r - b.q - b.r) = 2
)
SELECT
    cell_a,
    cell_b,
    len(list_intersect(in_a, in_b)) AS shared_places,
    len(in_a) AS places_a,
    len(in_b) AS places_b,
    shared_places / list_unique(in_a || in_b) AS overlap
FROM pairs
WHERE shared_places > 0
