-- uses: raw_documents
WITH split AS (
    SELECT *, doc ->> '$.formattedAddress' AS address, string_split(',,,,' || address, ',') AS segments
    FROM raw_documents
)
SELECT
    load_seq,
    doc ->> '$.id' AS place_id,
    doc ->> '$.displayName.text' AS name,
    trim(segments[-4 - (trim(segments[-4], ' ') IN ('Line', 'Road', 'Lane', 'Main', 'Cross', 'Street', 'Extension'))::INT], ' ') AS area,
    trim(segments[-3], ' ') AS city,
    string_split(segments[-2], ' ')[1] AS state,
    regexp_extract_all(address, '[0-9]{6}')[1] AS pincode,
    address,
    doc ->> '$.internationalPhoneNumber' AS phone,
    replace(phone, ' ', '') AS phone_clean,
    doc ->> '$.websiteUri' AS website,
    doc ->> '$.googleMapsUri' AS google_maps_url,
    try_cast(doc ->> '$.rating' AS DOUBLE) AS rating,
    try_cast(round(try_cast(doc ->> '$.userRatingCount' AS DOUBLE)) AS INT) AS review_count,
    doc ->> '$.businessStatus' AS business_status,
    try_cast(doc ->> '$.location.latitude' AS DOUBLE) AS latitude,
    try_cast(doc ->> '$.location.longitude' AS DOUBLE) AS longitude,
    doc ->> '$._business_type' AS business_type,
    try_cast(doc ->> '$._search_lat' AS DOUBLE) AS search_lat,
    try_cast(doc ->> '$._search_lng' AS DOUBLE) AS search_lng,
    ingested_at
FROM split
