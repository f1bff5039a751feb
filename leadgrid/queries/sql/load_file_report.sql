-- uses: scan_landed_files
WITH listed AS (
    SELECT file_key, count(*) AS times_listed, min(run_date) AS first_run_date
    FROM (SELECT run_date, unnest(file_keys) AS file_key FROM fetch_tasks)
    WHERE file_key IS NOT NULL
    GROUP BY file_key
)
SELECT
    file_key, times_listed, first_run_date,
    CASE
        WHEN file_key NOT IN (SELECT file_key FROM landed_files) THEN 'not_found'
        WHEN file_key NOT IN (SELECT file_key FROM place_files) THEN 'stray'
        WHEN file_key IN (SELECT file_key FROM place_files WHERE elements IS NULL) THEN 'unreadable'
        WHEN count(doc_index) = 0 THEN 'empty'
        ELSE 'loaded'
    END AS status,
    count(doc_index) AS documents,
    count(doc_index) FILTER (place_id IS NULL) AS documents_without_id
FROM listed LEFT JOIN scan_landed_files USING (file_key)
GROUP BY file_key, times_listed, first_run_date
