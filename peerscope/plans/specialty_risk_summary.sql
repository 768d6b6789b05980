base AS (
    SELECT rndrg_prvdr_type, count(DISTINCT rndrg_npi) AS providers, count(*) AS lines
    FROM provider_lines GROUP BY rndrg_prvdr_type
),
m AS (SELECT rndrg_prvdr_type, count(*) AS n FROM markup_anomalies GROUP BY 1),
u AS (SELECT rndrg_prvdr_type, count(*) AS n FROM em_upcoding GROUP BY 1),
v AS (SELECT rndrg_prvdr_type, count(*) AS n FROM peer_variance WHERE benchmark_variance_risk_points > 0 GROUP BY 1)
SELECT b.rndrg_prvdr_type, b.providers, b.lines, coalesce(m.n, 0) AS markup_lines,
       coalesce(u.n, 0) AS upcoding_providers, coalesce(v.n, 0) AS variance_lines,
       coalesce(m.n, 0) / b.lines * 100 AS markup_line_pct
FROM base b
LEFT JOIN m ON m.rndrg_prvdr_type IS NOT DISTINCT FROM b.rndrg_prvdr_type
LEFT JOIN u ON u.rndrg_prvdr_type IS NOT DISTINCT FROM b.rndrg_prvdr_type
LEFT JOIN v ON v.rndrg_prvdr_type IS NOT DISTINCT FROM b.rndrg_prvdr_type
