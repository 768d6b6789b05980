-- Not a job: the three scoring views over the audited warehouse (stored providers and
-- benchmarks), shared by the statements of the audit jobs.
w_lines AS (
    SELECT l.rndrg_npi, p.rndrg_prvdr_last_org_name, p.rndrg_prvdr_first_name,
           p.rndrg_prvdr_type, l.hcpcs_cd, l.place_of_srvc, l.tot_srvcs,
           l.avg_srvc_smtd_chrg, l.avg_medcr_alwd_amt, l.avg_medcr_pymt_amt
    FROM lines l JOIN prior_providers p USING (rndrg_npi)
),
w_markup AS (
    SELECT l.rndrg_npi, l.rndrg_prvdr_last_org_name, l.rndrg_prvdr_first_name,
           l.rndrg_prvdr_type, l.hcpcs_cd, l.avg_srvc_smtd_chrg, l.avg_medcr_alwd_amt,
           CAST(round(CAST(CAST(l.avg_srvc_smtd_chrg / l.avg_medcr_alwd_amt AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS provider_markup_ratio,
           CAST(round(CAST(CAST(b.peer_avg_markup_ratio AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS peer_group_markup_baseline,
           b.peer_row_count AS peer_group_row_count, 35 AS elasticity_risk_points
    FROM w_lines l JOIN prior_benchmarks b
      ON b.rndrg_prvdr_type = l.rndrg_prvdr_type AND b.hcpcs_cd = l.hcpcs_cd
    WHERE l.avg_srvc_smtd_chrg IS NOT NULL AND l.avg_medcr_alwd_amt > 0
      AND b.peer_avg_markup_ratio IS NOT NULL AND b.peer_row_count >= 10
      AND l.avg_srvc_smtd_chrg / l.avg_medcr_alwd_amt > b.peer_avg_markup_ratio * CAST(1.20 AS DOUBLE)
),
w_upcoding AS (
    SELECT m.rndrg_npi FROM em_mix m JOIN prior_providers p USING (rndrg_npi)
    WHERE m.total_em_volume > 0 AND m.total_em_volume >= 50
      AND m.volume_level_5 / m.total_em_volume > 0.5
),
w_peer_stats AS (
    SELECT rndrg_prvdr_type, hcpcs_cd, count(*) AS n
    FROM w_lines
    WHERE avg_medcr_alwd_amt IS NOT NULL AND avg_medcr_pymt_amt IS NOT NULL AND tot_srvcs IS NOT NULL
    GROUP BY rndrg_prvdr_type, hcpcs_cd
),
w_variance AS (
    SELECT l.rndrg_npi FROM w_lines l
    JOIN dim_procedures d ON d.hcpcs_cd = l.hcpcs_cd
    JOIN w_peer_stats s ON s.rndrg_prvdr_type = l.rndrg_prvdr_type AND s.hcpcs_cd = l.hcpcs_cd
),
w_coverage AS (
    SELECT count(*) AS eligible, count(b.hcpcs_cd) AS matched
    FROM w_lines l
    LEFT JOIN (SELECT DISTINCT rndrg_prvdr_type, hcpcs_cd FROM prior_benchmarks) b
      ON b.rndrg_prvdr_type = l.rndrg_prvdr_type AND b.hcpcs_cd = l.hcpcs_cd
    WHERE l.rndrg_prvdr_type IS NOT NULL AND trim(l.rndrg_prvdr_type, ' ') <> ''
      AND l.hcpcs_cd IS NOT NULL AND l.avg_srvc_smtd_chrg IS NOT NULL
      AND l.avg_medcr_alwd_amt IS NOT NULL AND l.avg_medcr_alwd_amt > 0
)
