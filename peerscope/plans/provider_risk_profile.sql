hits AS (
    SELECT rndrg_npi, 'markup' AS tag FROM markup_anomalies
    UNION ALL SELECT rndrg_npi, 'upcoding' FROM em_upcoding
    UNION ALL SELECT rndrg_npi, 'v40' FROM peer_variance WHERE benchmark_variance_risk_points = 40
    UNION ALL SELECT rndrg_npi, 'v20' FROM peer_variance WHERE benchmark_variance_risk_points = 20
),
per AS (
    SELECT rndrg_npi, count(*) FILTER (WHERE tag = 'markup') AS markup_lines,
           count(*) FILTER (WHERE tag = 'upcoding') AS up,
           count(*) FILTER (WHERE tag = 'v40') AS variance_40_lines,
           count(*) FILTER (WHERE tag = 'v20') AS variance_20_lines
    FROM hits GROUP BY rndrg_npi
)
SELECT p.rndrg_npi, d.rndrg_prvdr_last_org_name, d.rndrg_prvdr_first_name, d.rndrg_prvdr_type,
       p.markup_lines, CAST(CASE WHEN p.up > 0 THEN 30 ELSE 0 END AS INTEGER) AS upcoding_points,
       p.variance_40_lines, p.variance_20_lines,
       CAST((p.markup_lines > 0)::INT + (p.up > 0)::INT + (p.variance_40_lines + p.variance_20_lines > 0)::INT AS INTEGER) AS rules_hit
FROM per p JOIN dim_providers d USING (rndrg_npi)
