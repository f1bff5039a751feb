-- uses: missing_cell_types
SELECT cell_id, lat, lng, count(*)::INT AS missing_files FROM missing_cell_types GROUP BY ALL
