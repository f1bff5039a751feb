WITH steps AS (
    SELECT cell_id, (split_part(cell_id, '_', 1)::BIGINT + dq) || '_' || (split_part(cell_id, '_', 2)::BIGINT + dr) AS neighbour
    FROM search_cells, range(-1, 2) AS across(dq), range(-1, 2) AS along(dr)
    WHERE dq <> dr
)
SELECT * FROM steps WHERE neighbour IN (SELECT cell_id FROM search_cells)
