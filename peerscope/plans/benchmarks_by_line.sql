SELECT rndrg_prvdr_type, hcpcs_cd,
       CAST(round(CAST(CAST(CAST(sum(CAST(avg_srvc_smtd_chrg AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_submitted_charge,
       CAST(round(CAST(CAST(CAST(sum(CAST(avg_medcr_alwd_amt AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_allowed_amt,
       CAST(round(CAST(CAST(CAST(sum(CAST(avg_medcr_pymt_amt AS DECIMAL(28,10))) AS DOUBLE) / NULLIF(count(avg_medcr_pymt_amt), 0) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_payment_amt,
       CAST(round(CAST(CAST(CAST(sum(CAST(avg_srvc_smtd_chrg / avg_medcr_alwd_amt AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 6) AS DOUBLE) AS peer_avg_markup_ratio,
       count(*) AS peer_row_count
FROM lines
WHERE avg_srvc_smtd_chrg IS NOT NULL AND avg_medcr_alwd_amt > 0 AND rndrg_prvdr_type IS NOT NULL
GROUP BY rndrg_prvdr_type, hcpcs_cd
