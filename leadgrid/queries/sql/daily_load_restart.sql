-- uses: store_after_daily_load
SELECT
    load_seq, action, ingested_at,
    doc ->> '$.id' AS place_id,
    doc ->> '$.displayName.text' AS name,
    doc ->> '$.internationalPhoneNumber' AS phone,
    try_cast(doc ->> '$.rating' AS DOUBLE) AS rating,
    try_cast(round(try_cast(doc ->> '$.userRatingCount' AS DOUBLE)) AS INT) AS review_count,
    doc ->> '$.businessStatus' AS business_status,
    doc ->> '$._business_type' AS business_type,
    doc ->> '$._h3_index' AS cell_id
FROM store_after_daily_load
