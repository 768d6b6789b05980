tc AS (
    SELECT 'fact_provider_services' AS t, count(*) AS n FROM lines
    UNION ALL SELECT 'dim_providers', count(*) FROM prior_providers
    UNION ALL SELECT 'dim_procedures', count(*) FROM dim_procedures
    UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
    UNION ALL SELECT 'dim_benchmarks', count(*) FROM prior_benchmarks
),
vc AS (
    SELECT 'v_billing_elasticity_anomalies' AS v, count(*) AS n FROM w_markup
    UNION ALL SELECT 'v_em_upcoding_anomalies', count(*) FROM w_upcoding
    UNION ALL SELECT 'v_provider_peer_benchmark', count(*) FROM w_variance
),
ts AS (
    SELECT rndrg_prvdr_type, count(*) AS cnt FROM prior_providers
    WHERE rndrg_prvdr_type IS NOT NULL GROUP BY 1 ORDER BY cnt DESC, rndrg_prvdr_type LIMIT 10
),
ji AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM prior_providers p WHERE p.rndrg_npi = l.rndrg_npi)) AS orphans
    FROM lines l
),
fv AS (
    SELECT count(*) AS gaps FROM w_markup m
    WHERE NOT EXISTS (SELECT 1 FROM prior_benchmarks b
                      WHERE b.rndrg_prvdr_type = m.rndrg_prvdr_type AND b.hcpcs_cd = m.hcpcs_cd)
)
SELECT 'table_rows' AS "check", t AS subject, CAST(n AS VARCHAR) AS value,
       CASE WHEN n > 0 THEN 'OK' ELSE 'EMPTY' END AS status FROM tc
UNION ALL SELECT 'view_rows', v, CAST(n AS VARCHAR), CASE WHEN n > 0 THEN 'OK' ELSE 'ZERO' END FROM vc
UNION ALL SELECT 'top_specialty', rndrg_prvdr_type, CAST(cnt AS VARCHAR), 'OK' FROM ts
UNION ALL SELECT 'join_integrity', 'total_facts', CAST(total AS VARCHAR), CASE WHEN orphans > 0 THEN 'WARN' ELSE 'OK' END FROM ji
UNION ALL SELECT 'join_integrity', 'orphan_facts', CAST(orphans AS VARCHAR), CASE WHEN orphans > 0 THEN 'WARN' ELSE 'OK' END FROM ji
UNION ALL SELECT 'join_integrity', 'orphan_pct',
       CASE WHEN total = 0 THEN '0.00' ELSE format('{:.2f}', CAST(round(CAST(CAST(orphans / total * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)) END,
       CASE WHEN orphans > 0 THEN 'WARN' ELSE 'OK' END FROM ji
UNION ALL SELECT 'benchmark_groups', 'dim_benchmarks', CAST(count(*) AS VARCHAR), CASE WHEN count(*) = 0 THEN 'WARN' ELSE 'OK' END FROM prior_benchmarks
UNION ALL SELECT 'peer_coverage', 'eligible', CAST(eligible AS VARCHAR), 'OK' FROM w_coverage
UNION ALL SELECT 'peer_coverage', 'matched', CAST(matched AS VARCHAR), 'OK' FROM w_coverage
UNION ALL SELECT 'peer_coverage', 'unmatched', CAST(eligible - matched AS VARCHAR), 'OK' FROM w_coverage
UNION ALL SELECT 'peer_coverage', 'coverage_pct',
       CASE WHEN eligible = 0 THEN '0.00' ELSE format('{:.2f}', CAST(round(CAST(CAST(matched / eligible * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)) END,
       'OK' FROM w_coverage
UNION ALL SELECT 'fairness', 'anomalies_without_benchmark', CAST(gaps AS VARCHAR),
       CASE WHEN gaps = 0 AND c.eligible - c.matched = 0 THEN 'OK' ELSE 'WARN' END FROM fv, w_coverage c
UNION ALL SELECT 'fairness', 'verdict',
       CASE WHEN gaps = 0 AND c.eligible - c.matched = 0 THEN 'PASS' ELSE 'FAIL' END,
       CASE WHEN gaps = 0 AND c.eligible - c.matched = 0 THEN 'OK' ELSE 'WARN' END FROM fv, w_coverage c
