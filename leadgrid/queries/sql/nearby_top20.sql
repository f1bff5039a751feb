-- uses: latest_sightings
WITH in_range AS (
    SELECT
        c.cell_id, business_type, place_id,
        sqrt(((longitude - 82) * 107000 - (lng - 82) * 107000) ** 2 + ((latitude - 16) * 111000 - (lat - 16) * 111000) ** 2)
            AS distance_m
    FROM search_cells c JOIN latest_sightings ON latitude BETWEEN lat - 0.005 AND lat + 0.005
    WHERE distance_m <= 500 AND (latitude, longitude) <> (0, 0)
)
SELECT
    cell_id,
    business_type,
    row_number() OVER (PARTITION BY cell_id, business_type ORDER BY distance_m, place_id)::INT AS nearness_rank,
    place_id,
    distance_m,
    count(*) OVER (PARTITION BY cell_id, business_type) AS in_range
FROM in_range
QUALIFY nearness_rank <= 20
