SELECT cell_id, business_type, 'raw/' || cell_id || '/' || business_type || '.json' AS file_key, lat, lng, landed_at
FROM (SELECT *, unnest(['restaurant', 'catering_service', 'hostel', 'grocery_store']) AS business_type FROM search_cells)
LEFT JOIN landed_files ON landed_files.file_key = 'raw/' || cell_id || '/' || business_type || '.json'
