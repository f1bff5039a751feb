-- uses: leads_mart
WITH figures AS (
    SELECT
        count(*) AS row_count,
        100 * count(*) FILTER (NOT regexp_full_match(phone_clean, '\+91[0-9]{10}')) / greatest(count(*), 1) AS phone_format,
        count(*) - count(place_id) AS missing_place_id,
        count(*) - count(name) AS missing_name,
        count(*) - count(area) AS missing_area,
        count(*) - count(city) AS missing_city,
        count(DISTINCT place_id) FILTER (copies > 1) AS duplicate_place_id,
        count(*) FILTER (business_status NOT IN ('OPERATIONAL', 'CLOSED_TEMPORARILY')) AS invalid_status,
        count(*) FILTER (rating NOT BETWEEN 0 AND 5) AS rating_range
    FROM (SELECT *, count(*) OVER (PARTITION BY place_id) AS copies FROM leads_mart)
)
SELECT
    check_name,
    measured,
    CASE check_name WHEN 'row_count' THEN measured > 0 WHEN 'phone_format' THEN measured < 5 ELSE measured = 0 END AS passed
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME check_name VALUE measured)
