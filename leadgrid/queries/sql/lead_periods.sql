-- uses: judged_sightings
SELECT
    *,
    fetched_at::DATE AS from_day,
    lead(fetched_at::DATE, 1, 'infinity') OVER (PARTITION BY place_id ORDER BY fetched_at, sighting_id) AS replaced_on
FROM judged_sightings
WHERE place_id IS NOT NULL
QUALIFY is_open
