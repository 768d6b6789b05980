by_line AS (
    SELECT rndrg_prvdr_type, hcpcs_cd,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_srvc_smtd_chrg AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_submitted_charge,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_medcr_alwd_amt AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_allowed_amt,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_medcr_pymt_amt AS DECIMAL(28,10))) AS DOUBLE) / NULLIF(count(avg_medcr_pymt_amt), 0) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_payment_amt,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_srvc_smtd_chrg / avg_medcr_alwd_amt AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 6) AS DOUBLE) AS peer_avg_markup_ratio,
           count(*) AS peer_row_count
    FROM lines
    WHERE avg_srvc_smtd_chrg IS NOT NULL AND avg_medcr_alwd_amt > 0 AND rndrg_prvdr_type IS NOT NULL
    GROUP BY rndrg_prvdr_type, hcpcs_cd
)
SELECT coalesce(l.rndrg_prvdr_type, p.rndrg_prvdr_type) AS rndrg_prvdr_type,
       coalesce(l.hcpcs_cd, p.hcpcs_cd) AS hcpcs_cd,
       l.hcpcs_cd IS NOT NULL AS in_line_builder, p.hcpcs_cd IS NOT NULL AS in_provider_builder,
       l.peer_row_count AS line_row_count, p.peer_row_count AS provider_row_count,
       l.peer_avg_markup_ratio AS line_markup, p.peer_avg_markup_ratio AS provider_markup
FROM by_line l FULL OUTER JOIN benchmarks_by_provider p
  ON l.rndrg_prvdr_type = p.rndrg_prvdr_type AND l.hcpcs_cd = p.hcpcs_cd
WHERE l.hcpcs_cd IS NULL OR p.hcpcs_cd IS NULL
   OR l.peer_avg_submitted_charge IS DISTINCT FROM p.peer_avg_submitted_charge
   OR l.peer_avg_allowed_amt IS DISTINCT FROM p.peer_avg_allowed_amt
   OR l.peer_avg_payment_amt IS DISTINCT FROM p.peer_avg_payment_amt
   OR l.peer_avg_markup_ratio IS DISTINCT FROM p.peer_avg_markup_ratio
   OR l.peer_row_count IS DISTINCT FROM p.peer_row_count
