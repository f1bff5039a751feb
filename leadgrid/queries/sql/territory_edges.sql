SELECT
    territory_id,
    territory_name,
    boundary[i][1] AS lng1,
    boundary[i][2] AS lat1,
    boundary[i % len(boundary) + 1][1] AS lng2,
    boundary[i % len(boundary) + 1][2] AS lat2
FROM (SELECT *, generate_subscripts(boundary, 1) AS i FROM territories
    WHERE len(boundary) >= 3
        AND len(list_filter(boundary, lambda v: len(v) = 2 AND abs(v[1]) <= 180 AND abs(v[2]) <= 90)) = len(boundary))
