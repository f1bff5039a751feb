-- uses: scan_landed_files
WITH placed AS (
    SELECT *, CASE WHEN regexp_full_match(cell_id, '-?[0-9]{1,9}_-?[0-9]{1,9}') THEN string_split(cell_id, '_')::INT[] END AS axial
    FROM place_files
)
SELECT
    floor(axial[1] / 64)::INT AS block_q,
    floor(axial[2] / 64)::INT AS block_r,
    placed.business_type,
    count(DISTINCT file_key) AS files,
    count(*) FILTER (elements IS NULL) AS unreadable_files,
    count(*) FILTER (elements IS NOT NULL AND doc_index IS NULL) AS empty_files,
    count(doc_index) AS documents,
    count(DISTINCT place_id) AS places
FROM placed LEFT JOIN scan_landed_files USING (file_key)
GROUP BY 1, 2, 3
