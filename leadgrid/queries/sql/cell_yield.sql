WITH origins AS (
    SELECT place_id, count(DISTINCT cell_id) AS cells, first(cell_id ORDER BY fetched_at, sighting_id) AS first_cell
    FROM sightings
    GROUP BY place_id
)
SELECT
    cell_id,
    count(DISTINCT sighting_id) AS sighting_count,
    count(DISTINCT place_id) AS places,
    count(DISTINCT place_id) FILTER (cells = 1) AS exclusive_places,
    count(DISTINCT place_id) FILTER (first_cell = cell_id) AS first_found,
    max(fetched_at) AS last_fetched_at
FROM search_cells LEFT JOIN sightings USING (cell_id) LEFT JOIN origins USING (place_id)
GROUP BY cell_id
