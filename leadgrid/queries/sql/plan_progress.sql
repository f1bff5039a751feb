-- uses: unprocessed_cells
SELECT
    count(*) AS total_cells,
    count(*) - count(u.cell_id) AS processed_cells,
    count(u.cell_id) AS cells_to_fetch,
    count(*) FILTER (u.missing_files = 4) AS untouched_cells,
    coalesce(sum(u.missing_files), 0)::BIGINT AS missing_files,
    4 * cells_to_fetch AS api_calls
FROM search_cells c LEFT JOIN unprocessed_cells u ON u.cell_id = c.cell_id
