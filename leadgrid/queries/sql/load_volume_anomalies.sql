-- uses: distinct_sightings
WITH loaded AS (
    SELECT business_type, ingested_at::DATE AS load_date, sighting_id FROM distinct_sightings WHERE ingested_at IS NOT NULL
), calendar AS (
    SELECT business_type, unnest((SELECT generate_series(min(load_date), max(load_date), INTERVAL 1 DAY) FROM loaded))::DATE AS load_date
    FROM (SELECT DISTINCT business_type FROM loaded)
), volumes AS (
    SELECT business_type, load_date, count(sighting_id) AS row_count
    FROM calendar LEFT JOIN loaded USING (business_type, load_date)
    GROUP BY ALL
), judged AS (
    SELECT
        *,
        CASE WHEN count(*) OVER earlier >= 4 THEN median(row_count::DOUBLE) OVER earlier END AS baseline,
        CASE WHEN count(*) OVER earlier >= 4 THEN mad(row_count::DOUBLE) OVER earlier END AS spread
    FROM volumes
    WINDOW earlier AS (PARTITION BY business_type ORDER BY load_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT
    *,
    CASE
        WHEN baseline IS NULL THEN 'no_history'
        WHEN row_count > baseline + 5 * spread THEN 'spike'
        WHEN row_count < baseline - 5 * spread THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM judged
