SELECT
    file_key,
    landed_at,
    split_part(file_key, '/', 2) AS cell_id,
    replace(split_part(file_key, '/', 3), '.json', '') AS business_type,
    CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN json_extract(try_cast(body AS JSON), '$[*]') END AS elements
FROM landed_files
WHERE regexp_full_match(file_key, 'raw/[^/]+/(restaurant|catering_service|hostel|grocery_store)\.json')
