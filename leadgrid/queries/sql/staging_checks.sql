-- uses: failed_rows
SELECT
    check_name,
    if(check_name = 'duplicate_place_id', count(DISTINCT place_id), count(load_seq))::DOUBLE AS measured,
    measured = 0 AS passed
FROM unnest(['missing_place_id', 'duplicate_place_id', 'missing_area', 'generic_area', 'short_area']) AS checks(check_name)
LEFT JOIN failed_rows ON reason = check_name
GROUP BY check_name
