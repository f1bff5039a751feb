-- uses: located_hubs
WITH disks AS (
    SELECT hub_id, q + dq AS cell_q, r + dr AS cell_r, (abs(dq) + abs(dr) + abs(dq + dr)) // 2 AS steps
    FROM located_hubs, range(-rings, rings + 1) AS across(dq), range(-rings, rings + 1) AS along(dr)
    WHERE steps <= rings
)
SELECT
    cell_q || '_' || cell_r AS cell_id,
    16 + 691.5 * cell_r / 111000 AS lat,
    82 + 461 * sqrt(3) * (cell_q + cell_r / 2) / 107000 AS lng,
    min(hub_id) AS first_hub_id,
    count(*) AS hub_count,
    min(steps)::INT AS min_steps
FROM disks
GROUP BY cell_q, cell_r
