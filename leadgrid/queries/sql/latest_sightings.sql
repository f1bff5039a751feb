-- uses: distinct_sightings
SELECT
    place_id, sighting_id, name, address, phone, website, google_maps_url, rating, review_count, business_status,
    latitude, longitude, business_type, cell_id, fetched_at,
    min(fetched_at) OVER (PARTITION BY place_id) AS first_fetched_at,
    count(*) OVER (PARTITION BY place_id) AS sighting_count
FROM distinct_sightings
WHERE place_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, sighting_id DESC) = 1
