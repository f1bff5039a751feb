-- uses: region_cells, place_files
SELECT
    territory_id,
    count(cell_id) AS total_cells,
    count(*) FILTER (cell_id IN (SELECT cell_id FROM search_cells)) AS planned_cells,
    count(done.cell_id) AS processed_cells,
    processed_cells / nullif(total_cells, 0) AS processed_share
FROM territories
LEFT JOIN region_cells USING (territory_id)
LEFT JOIN (SELECT cell_id FROM place_files GROUP BY cell_id HAVING count(*) = 4) AS done USING (cell_id)
GROUP BY territory_id
