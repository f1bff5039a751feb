SELECT 'row_count' AS check_name, count(*)::DOUBLE AS measured, measured > 0 AS passed FROM raw_places
UNION ALL
SELECT 'freshness', date_diff('microsecond', max(ingested_at), TIMESTAMP '2025-04-01 06:00:00') / 1e6 AS age,
    coalesce(age < 86400, false)
FROM raw_places
UNION ALL
SELECT 'missing_ingested_at', count(*), count(*) = 0 FROM raw_places WHERE ingested_at IS NULL
