-- uses: distinct_sightings
SELECT
    place_id,
    string_agg(DISTINCT business_type, ',' ORDER BY business_type) AS business_types,
    count(DISTINCT business_type)::INT AS type_count,
    first(business_type ORDER BY times DESC, business_type) AS main_type,
    max(times) / count(*) AS main_share,
    count(DISTINCT cell_id) AS cell_count
FROM (SELECT *, count(*) OVER (PARTITION BY place_id, business_type) AS times FROM distinct_sightings)
WHERE place_id IS NOT NULL
GROUP BY place_id
