-- uses: new_documents
SELECT
    file_key,
    doc_index,
    doc ->> '$.id' AS place_id,
    4 + list_count(doc ->> [
        '$.id', '$.displayName', '$.formattedAddress', '$.internationalPhoneNumber', '$.rating',
        '$.userRatingCount', '$.websiteUri', '$.googleMapsUri', '$.businessStatus', '$.location'
    ])::INT AS field_count,
    business_type, search_lat, search_lng, cell_id
FROM new_documents
WHERE doc_index IS NOT NULL
UNION ALL BY NAME
SELECT file_key FROM new_documents WHERE doc_index IS NULL
