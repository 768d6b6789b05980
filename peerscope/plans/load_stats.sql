SELECT (SELECT count(*) FROM resolved) AS rows_read,
       (SELECT count(*) FROM lines) AS rows_extracted,
       (SELECT count(*) FROM dim_providers) AS providers,
       (SELECT count(*) FROM dim_procedures) AS procedures,
       (SELECT count(*) FROM dim_geography) AS geographies,
       (SELECT count(*) FROM lines) AS facts,
       (SELECT count(*) FROM benchmarks_by_provider) AS benchmark_groups
