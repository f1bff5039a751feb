-- uses: raw_documents
WITH fields AS (
    SELECT *, doc ->> ('$.' || field_path) AS text, try_cast(text AS DOUBLE) AS number
    FROM raw_documents,
        unnest(['rating', 'userRatingCount', 'location.latitude', 'location.longitude', '_search_lat', '_search_lng'])
            AS paths(field_path)
)
SELECT
    load_seq,
    field_path,
    doc ->> '$.id' AS place_id,
    CASE WHEN json_type(doc, '$.' || field_path) = 'VARCHAR' THEN text END AS bad_text
FROM fields
WHERE text IS NOT NULL AND (number IS NULL OR field_path = 'userRatingCount' AND try_cast(round(number) AS INT) IS NULL)
UNION ALL
SELECT load_seq, '$', NULL, NULL FROM raw_documents WHERE raw_data IS NOT NULL AND json_type(doc) IS DISTINCT FROM 'OBJECT'
