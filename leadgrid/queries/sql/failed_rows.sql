-- uses: stg_places
WITH judged AS (
    SELECT
        load_seq,
        place_id,
        place_id IS NULL AS missing_place_id,
        name IS NULL AS missing_name,
        area IS NULL AS missing_area,
        city IS NULL AS missing_city,
        ingested_at IS NULL AS missing_ingested_at,
        count(place_id) OVER (PARTITION BY place_id) > 1 AS duplicate_place_id,
        area IN ('Line', 'Road', 'Lane', 'Main', 'Cross', 'Street', 'Extension', 'India') AS generic_area,
        length(area) < 3 AS short_area,
        business_status NOT IN ('OPERATIONAL', 'CLOSED_TEMPORARILY') AS invalid_status,
        NOT regexp_full_match(phone_clean, '\+91[0-9]{10}') AS phone_format,
        rating NOT BETWEEN 0 AND 5 AS rating_range
    FROM stg_places
)
SELECT load_seq, reason, place_id
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (load_seq, place_id)) INTO NAME reason VALUE applies)
WHERE applies
