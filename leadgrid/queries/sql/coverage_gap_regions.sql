-- uses: unprocessed_cells, planned_neighbours
WITH RECURSIVE reached(origin, cell_id) AS (
    SELECT cell_id, cell_id FROM unprocessed_cells
    UNION
    SELECT origin, neighbour FROM reached JOIN planned_neighbours USING (cell_id)
    WHERE origin < neighbour AND neighbour IN (SELECT cell_id FROM unprocessed_cells)
)
SELECT gap_id, count(*) AS cell_count, sum(missing_files)::BIGINT AS missing_files, avg(lat) AS center_lat, avg(lng) AS center_lng
FROM (SELECT cell_id, min(origin) AS gap_id FROM reached GROUP BY cell_id) JOIN unprocessed_cells USING (cell_id)
GROUP BY gap_id
