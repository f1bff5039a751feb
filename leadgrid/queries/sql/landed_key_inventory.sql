-- uses: place_files
SELECT
    file_key,
    CASE
        WHEN cell_id IS NULL THEN 'stray'
        WHEN cell_id IN (SELECT cell_id FROM search_cells) THEN 'planned'
        ELSE 'unplanned'
    END AS kind,
    cell_id,
    business_type,
    strlen(body) AS size_bytes,
    landed_files.landed_at
FROM landed_files LEFT JOIN place_files USING (file_key)
