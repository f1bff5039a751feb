-- uses: service_calls
SELECT file_key, requested_at AS landed_at, position::INT - 1 AS doc_index, doc, business_type, search_lat, search_lng, cell_id
FROM (FROM service_calls SEMI JOIN search_cells USING (cell_id) WHERE useful)
LEFT JOIN unnest(list_filter(json_extract(body, '$.places[*]'), lambda place: json_type(place) = 'OBJECT'))
    WITH ORDINALITY AS places(doc, position) ON true
