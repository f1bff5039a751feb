-- uses: located_leads
SELECT c.cell_id, place_id, business_type, sqrt((x - (lng - 82) * 107000) ** 2 + (y - (lat - 16) * 111000) ** 2) AS distance_m
FROM search_cells c JOIN located_leads ON latitude BETWEEN lat - 0.005 AND lat + 0.005
WHERE distance_m <= 500
