counts AS (
SELECT 'fact_provider_services' AS table_name, count(*) AS row_count FROM lines
UNION ALL SELECT 'dim_providers', count(*) FROM prior_providers
UNION ALL SELECT 'dim_procedures', count(*) FROM dim_procedures
UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'dim_benchmarks', count(*) FROM prior_benchmarks
)
SELECT table_name, row_count, CASE WHEN row_count > 0 THEN 'OK' ELSE 'EMPTY' END AS status FROM counts
