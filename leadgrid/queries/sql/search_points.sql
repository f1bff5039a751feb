-- uses: hub_cells, region_cells
SELECT DISTINCT ON (cell_id) cell_id, lat, lng FROM (FROM hub_cells UNION ALL BY NAME FROM region_cells)
