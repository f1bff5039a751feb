-- uses: judged_sightings
SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    business_type,
    count(*) AS row_count,
    count(*) - count(place_id) AS missing_place_id,
    count(*) - count(name) AS missing_name,
    count(*) - count(area) AS missing_area,
    count(*) FILTER (NOT regexp_full_match(phone_clean, '\+91[0-9]{10}')) AS phone_format,
    count(*) FILTER (rating NOT BETWEEN 0 AND 5) AS rating_range,
    count(*) FILTER (ingested_at > fetched_at + INTERVAL 24 HOUR) AS late_rows,
    20 * phone_format < row_count AND missing_place_id + missing_name + missing_area + rating_range = 0 AS passed
FROM judged_sightings
GROUP BY 1, 2
