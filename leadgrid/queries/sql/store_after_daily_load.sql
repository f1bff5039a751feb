-- uses: archive_documents, new_documents, unprocessed_cells, raw_documents
WITH completed AS (
    SELECT cell_id FROM unprocessed_cells JOIN new_documents USING (cell_id)
    GROUP BY cell_id, missing_files
    HAVING count(DISTINCT file_key) = missing_files
), batch AS (
    SELECT landed_at, file_key, doc_index, doc FROM archive_documents SEMI JOIN completed USING (cell_id)
    UNION ALL
    SELECT landed_at, file_key, doc_index,
        json_merge_patch(doc, json_object('_business_type', business_type, '_h3_index', cell_id))
    FROM new_documents SEMI JOIN completed USING (cell_id)
    WHERE doc_index IS NOT NULL
), source AS (
    SELECT DISTINCT ON (id) doc ->> '$.id' AS id, doc FROM batch ORDER BY id, landed_at DESC, file_key DESC, doc_index DESC
)
SELECT
    load_seq,
    CASE WHEN source.doc IS NULL THEN 'kept' WHEN load_seq IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    if(source.doc IS NULL, stored.ingested_at, TIMESTAMP '2025-04-01 06:00:00') AS ingested_at,
    coalesce(source.doc, stored.doc) AS doc
FROM raw_documents stored FULL JOIN source ON source.id = (stored.doc ->> '$.id')
