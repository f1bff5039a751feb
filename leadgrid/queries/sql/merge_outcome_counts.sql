-- uses: distinct_sightings
WITH reduced AS (
    SELECT
        ingested_at,
        count(*) AS copies,
        place_id IS NOT NULL AND ingested_at > min(ingested_at) OVER (PARTITION BY place_id) AS matched
    FROM distinct_sightings
    WHERE ingested_at IS NOT NULL
    GROUP BY ingested_at, place_id
)
SELECT
    ingested_at,
    sum(copies)::BIGINT AS loaded_rows,
    sum(copies - 1)::BIGINT AS duplicates_dropped,
    count(*) FILTER (matched) AS updated,
    count(*) FILTER (NOT matched) AS inserted,
    (sum(inserted) OVER (ORDER BY ingested_at) - count(*))::BIGINT AS kept,
    sum(inserted) OVER (ORDER BY ingested_at)::BIGINT AS store_rows
FROM reduced
GROUP BY ingested_at
