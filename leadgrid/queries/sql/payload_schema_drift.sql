-- uses: archive_documents
WITH top_level AS (
    SELECT file_key, doc_index, landed_at, field.key AS field_path, field.type, field.value
    FROM archive_documents, json_each(doc) AS field
), fields AS (
    SELECT * EXCLUDE (value) FROM top_level
    UNION ALL
    SELECT file_key, doc_index, landed_at, field_path || '.' || child.key, child.type
    FROM (FROM top_level WHERE type = 'OBJECT') AS parent, json_each(parent.value) AS child
)
SELECT
    field_path,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END
        AS json_type,
    count(DISTINCT (file_key, doc_index)) AS documents,
    documents / (SELECT count(*) FROM archive_documents) AS share,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM fields
GROUP BY 1, 2
