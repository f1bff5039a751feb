SELECT
    as_of,
    (SELECT max(ingested_at) FROM raw_places) AS max_loaded_at,
    date_diff('microsecond', (SELECT max(ingested_at) FROM raw_places), as_of) / 1e6 AS age_seconds,
    CASE
        WHEN (SELECT max(ingested_at) FROM raw_places) >= as_of - INTERVAL 1 DAY THEN 'pass'
        WHEN (SELECT max(ingested_at) FROM raw_places) >= as_of - INTERVAL 2 DAY THEN 'warn'
        ELSE 'error'
    END AS status,
    (SELECT count(*) FROM raw_places WHERE raw_data IS NULL) AS null_raw_data,
    (SELECT count(*) FROM raw_places WHERE ingested_at IS NULL) AS null_ingested_at,
    NOT EXISTS (FROM raw_places WHERE raw_data IS NULL OR ingested_at IS NULL) AS tests_passed
FROM generate_series(TIMESTAMP '2025-04-01 06:00:00', TIMESTAMP '2025-04-03 06:00:00', INTERVAL 1 DAY) AS times(as_of)
