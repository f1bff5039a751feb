-- uses: leads_by_area, coverage_stats
SELECT 'raw' AS layer, 'places' AS relation_name, 'table' AS kind, count(*) AS row_count FROM raw_places
UNION ALL SELECT 'staging', 'stg_places', 'view', count(*) FROM stg_places
UNION ALL SELECT 'prod', 'leads', 'table', count(*) FROM leads_mart
UNION ALL SELECT 'prod', 'leads_by_area', 'table', count(*) FROM leads_by_area
UNION ALL SELECT 'prod', 'coverage_stats', 'table', count(*) FROM coverage_stats
