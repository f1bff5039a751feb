-- uses: place_files
WITH region AS (
    SELECT q, r, q || '_' || r AS cell_id
    FROM range(-600, 600) AS columns(q), range(-450, 450) AS lines(r)
    WHERE abs(461 * sqrt(3) * (q + r / 2) / 107000) < 2.5 AND abs(691.5 * r / 111000) < 2.5
), progress AS (
    SELECT q, r, 4 - count(file_key) AS missing FROM region LEFT JOIN place_files USING (cell_id) GROUP BY q, r
)
SELECT
    floor(q / 64)::INT AS block_q,
    floor(r / 64)::INT AS block_r,
    count(*) AS total_cells,
    count(*) FILTER (missing = 0) AS processed_cells,
    count(*) FILTER (missing > 0) AS cells_to_fetch,
    sum(missing)::BIGINT AS missing_files
FROM progress
GROUP BY 1, 2
