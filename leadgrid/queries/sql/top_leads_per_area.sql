-- uses: ranked_calls
SELECT
    city,
    area,
    row_number() OVER (PARTITION BY city, area ORDER BY call_order)::INT AS area_rank,
    place_id, name, phone, priority_tier,
    count(*) OVER (PARTITION BY city, area) AS area_callable
FROM ranked_calls
QUALIFY area_rank <= 5
