-- uses: distinct_sightings
WITH latest_answers AS (
    SELECT cell_id, business_type, fetched_at AS answered_at, count(*) >= 20 AS is_full, list(place_id) AS returned
    FROM distinct_sightings
    GROUP BY cell_id, business_type, fetched_at
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY cell_id, business_type)
)
SELECT place_id, max(fetched_at) AS last_seen_at, count(DISTINCT (cell_id, business_type)) AS slots, max(answered_at) AS checked_at
FROM sightings JOIN latest_answers USING (cell_id, business_type)
WHERE place_id IS NOT NULL
GROUP BY place_id
HAVING NOT bool_or(is_full OR list_contains(returned, place_id))
