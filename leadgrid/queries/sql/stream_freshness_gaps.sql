WITH steps AS (
    SELECT business_type, fetched_at AS gap_start, lead(fetched_at) OVER (PARTITION BY business_type ORDER BY fetched_at) AS gap_end
    FROM sightings
)
SELECT *, date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds, if(gap_seconds > 172800, 'error', 'warn') AS severity
FROM steps
WHERE gap_seconds > 86400
