-- uses: radius_search
WITH reach AS (
    SELECT l.cell_id, count(s.cell_id) AS circles FROM located_leads l LEFT JOIN radius_search s USING (place_id)
    GROUP BY place_id, l.cell_id
)
SELECT
    cell_id,
    cell_id IN (SELECT cell_id FROM search_cells) AS planned,
    count(*) AS total_leads,
    count(*) FILTER (circles = 0) AS unreached,
    count(*) FILTER (circles = 1) AS reached_once,
    count(*) FILTER (circles > 1) AS reached_more,
    sum(greatest(circles - 1, 0))::BIGINT AS surplus_hits
FROM reach
GROUP BY cell_id
