-- uses: archive_documents
SELECT
    file_key, doc_index, landed_at, cell_id, business_type,
    doc ->> '$.id' AS place_id,
    doc ->> '$.displayName.text' AS name,
    doc ->> '$.formattedAddress' AS address,
    doc ->> '$.internationalPhoneNumber' AS phone,
    doc ->> '$.websiteUri' AS website,
    doc ->> '$.googleMapsUri' AS google_maps_url,
    try_cast(doc ->> '$.rating' AS DOUBLE) AS rating,
    try_cast(round(try_cast(doc ->> '$.userRatingCount' AS DOUBLE)) AS INT) AS review_count,
    doc ->> '$.businessStatus' AS business_status,
    try_cast(doc ->> '$.location.latitude' AS DOUBLE) AS latitude,
    try_cast(doc ->> '$.location.longitude' AS DOUBLE) AS longitude,
    try_cast(doc ->> '$._search_lat' AS DOUBLE) AS search_lat,
    try_cast(doc ->> '$._search_lng' AS DOUBLE) AS search_lng
FROM archive_documents
