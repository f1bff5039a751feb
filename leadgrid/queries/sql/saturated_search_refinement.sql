-- uses: archive_documents
WITH saturated AS (
    SELECT split_part(cell_id, '_', 1)::BIGINT AS q, split_part(cell_id, '_', 2)::BIGINT AS r, business_type
    FROM archive_documents SEMI JOIN search_cells USING (cell_id)
    GROUP BY cell_id, business_type
    HAVING count(*) >= 20
), fine AS (
    SELECT 2 * q + dq AS a, 2 * r + dr AS b, business_type
    FROM saturated, range(-1, 2) AS across(dq), range(-1, 2) AS along(dr)
    WHERE abs(dq + dr) <= 1
)
SELECT
    a || '_' || b AS fine_cell_id,
    business_type,
    16 + 345.75 * b / 111000 AS lat,
    82 + 230.5 * sqrt(3) * (a + b / 2) / 107000 AS lng,
    count(*)::INT AS parent_cells
FROM fine
GROUP BY a, b, business_type
