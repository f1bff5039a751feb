-- uses: located_leads, territory_edges
WITH inside AS (
    SELECT place_id, territory_id, territory_name
    FROM located_leads JOIN territory_edges ON latitude >= least(lat1, lat2) AND latitude < greatest(lat1, lat2)
    WHERE longitude < lng1 + (latitude - lat1) * (lng2 - lng1) / nullif(lat2 - lat1, 0)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT place_id, territory_id, territory_name, priority_tier, has_phone FROM located_leads LEFT JOIN inside USING (place_id)
