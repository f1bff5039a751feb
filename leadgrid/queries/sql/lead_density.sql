-- uses: located_leads
SELECT
    (q + dq) || '_' || (r + dr) AS cell_id,
    count(*) FILTER (dq = 0 AND dr = 0) AS own_leads,
    count(*) AS disk_leads,
    count(*) FILTER (has_phone) AS disk_callable,
    count(*) FILTER (has_phone AND priority_tier = 'HIGH') AS disk_callable_high
FROM located_leads, range(-1, 2) AS across(dq), range(-1, 2) AS along(dr)
WHERE abs(dq + dr) <= 1
GROUP BY 1
