-- uses: service_calls
SELECT
    date_trunc('hour', requested_at) AS hour_start,
    business_type,
    count(*) AS calls,
    count(*) FILTER (c.useful) AS useful,
    count(*) FILTER (usable AND NOT c.useful) AS redundant,
    count(*) FILTER (status_code = 429) AS throttled,
    count(*) FILTER (status_code IS NULL) AS timed_out,
    count(*) FILTER (NOT usable AND status_code <> 429) AS other_failures,
    count(*) FILTER (attempt > 1) AS retries
FROM service_calls c
GROUP BY 1, 2
