-- uses: place_files
SELECT cell_id, min(landed_at) AS first_landed_at, max(landed_at) AS completed_at,
    count(*) FILTER (len(elements) = 0)::INT AS empty_files
FROM place_files SEMI JOIN search_cells USING (cell_id)
GROUP BY cell_id
HAVING count(*) = 4
