-- uses: distinct_sightings
WITH marked AS (
    SELECT
        *,
        (name, address, phone, business_status) IS DISTINCT FROM
            lag((name, address, phone, business_status)) OVER (PARTITION BY place_id ORDER BY fetched_at, sighting_id) AS starts
    FROM distinct_sightings
    WHERE place_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY place_id ORDER BY fetched_at, sighting_id)::INT AS version_no FROM marked
)
SELECT
    place_id, version_no, name, address, phone, business_status,
    min(fetched_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY place_id ORDER BY version_no) AS valid_to,
    count(*) AS sighting_count
FROM numbered
GROUP BY place_id, version_no, name, address, phone, business_status
