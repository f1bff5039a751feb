-- uses: archive_backfill, current_places
WITH compared AS (
    SELECT
        place_id,
        file_key,
        load_seq,
        concat_ws(
            ',',
            if(a.address IS DISTINCT FROM s.address, 'address', NULL),
            if(a.business_status IS DISTINCT FROM s.business_status, 'business_status', NULL),
            if(a.name IS DISTINCT FROM s.name, 'name', NULL),
            if(a.phone IS DISTINCT FROM s.phone, 'phone', NULL),
            if(a.rating IS DISTINCT FROM s.rating, 'rating', NULL),
            if(a.review_count IS DISTINCT FROM s.review_count, 'review_count', NULL)
        ) AS differences
    FROM archive_backfill a FULL JOIN current_places s USING (place_id)
    WHERE place_id IS NOT NULL
)
SELECT
    place_id,
    CASE
        WHEN load_seq IS NULL THEN 'only_archive'
        WHEN file_key IS NULL THEN 'only_store'
        WHEN differences = '' THEN 'same'
        ELSE 'different'
    END AS status,
    if(status = 'different', differences, NULL) AS differing_fields,
    file_key,
    (SELECT count(*) FROM stg_places s WHERE s.place_id = compared.place_id) AS store_rows
FROM compared
