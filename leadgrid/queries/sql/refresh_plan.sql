-- uses: expected_files
SELECT
    cell_id,
    if(count(landed_at) < 4, 'incomplete', 'stale') AS reason,
    (4 - count(landed_at))::INT AS missing_files,
    count(*) FILTER (landed_at < TIMESTAMP '2025-04-01 06:00:00' - INTERVAL 30 DAY)::INT AS stale_files,
    min(landed_at) AS oldest_landed_at
FROM expected_files
GROUP BY cell_id
HAVING missing_files + stale_files > 0
