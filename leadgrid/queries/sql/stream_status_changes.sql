-- uses: distinct_sightings
SELECT
    sighting_id,
    place_id,
    fetched_at AS changed_at,
    lag(business_status) OVER (PARTITION BY place_id ORDER BY fetched_at, sighting_id) AS old_status,
    business_status AS new_status
FROM distinct_sightings
WHERE place_id IS NOT NULL AND business_status IS NOT NULL
QUALIFY old_status <> new_status
