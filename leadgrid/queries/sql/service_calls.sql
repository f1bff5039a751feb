WITH calls AS (
    SELECT DISTINCT
        *,
        'raw/' || cell_id || '/' || business_type || '.json' AS file_key,
        coalesce(status_code = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS usable
    FROM api_responses
)
SELECT
    *,
    usable AND file_key NOT IN (SELECT file_key FROM landed_files)
        AND row_number() OVER (PARTITION BY file_key, usable ORDER BY requested_at, request_id) = 1 AS useful
FROM calls
