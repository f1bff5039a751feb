-- uses: archive_documents, raw_documents
WITH batch AS (
    FROM archive_documents WHERE file_key IN (SELECT unnest(file_keys) FROM fetch_tasks)
), source AS (
    SELECT DISTINCT ON (id) doc ->> '$.id' AS id, doc FROM batch ORDER BY id, landed_at DESC, file_key DESC, doc_index DESC
)
SELECT
    load_seq,
    CASE WHEN source.doc IS NULL THEN 'kept' WHEN load_seq IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    if(source.doc IS NULL, stored.ingested_at, TIMESTAMP '2025-04-01 06:00:00') AS ingested_at,
    coalesce(source.doc, stored.doc) AS doc
FROM raw_documents stored FULL JOIN source ON source.id = (stored.doc ->> '$.id')
