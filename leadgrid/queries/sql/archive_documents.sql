-- uses: place_files
SELECT file_key, landed_at, cell_id, business_type, position::INT - 1 AS doc_index, doc
FROM place_files, unnest(elements) WITH ORDINALITY AS element(doc, position)
WHERE json_type(doc) = 'OBJECT'
