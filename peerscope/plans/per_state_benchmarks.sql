s_lines AS (
    SELECT * FROM cleaned
    WHERE regexp_full_match(rndrg_prvdr_state_abrvtn, '[A-Z]{2}')
      AND rndrg_npi IS NOT NULL AND hcpcs_cd IS NOT NULL AND rndrg_prvdr_zip5 IS NOT NULL
),
s_providers AS (
    SELECT rndrg_prvdr_state_abrvtn, rndrg_npi, rndrg_prvdr_last_org_name, rndrg_prvdr_first_name,
           rndrg_prvdr_crdntl, rndrg_prvdr_type
    FROM (SELECT *, row_number() OVER (
                PARTITION BY rndrg_prvdr_state_abrvtn, rndrg_npi
                ORDER BY rndrg_prvdr_last_org_name ASC NULLS LAST, rndrg_prvdr_first_name ASC NULLS LAST,
                         rndrg_prvdr_crdntl ASC NULLS LAST, rndrg_prvdr_type ASC NULLS LAST) AS rn
          FROM s_lines) WHERE rn = 1
),
s_provider_lines AS (
    SELECT l.rndrg_prvdr_state_abrvtn, l.rndrg_npi, p.rndrg_prvdr_last_org_name,
           p.rndrg_prvdr_first_name, p.rndrg_prvdr_type, l.hcpcs_cd, l.avg_srvc_smtd_chrg,
           l.avg_medcr_alwd_amt, l.avg_medcr_pymt_amt
    FROM s_lines l JOIN s_providers p USING (rndrg_prvdr_state_abrvtn, rndrg_npi)
),
s_benchmarks AS (
    SELECT rndrg_prvdr_state_abrvtn, rndrg_prvdr_type, hcpcs_cd,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_srvc_smtd_chrg AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_submitted_charge,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_medcr_alwd_amt AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_allowed_amt,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_medcr_pymt_amt AS DECIMAL(28,10))) AS DOUBLE) / NULLIF(count(avg_medcr_pymt_amt), 0) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_payment_amt,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_srvc_smtd_chrg / avg_medcr_alwd_amt AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 6) AS DOUBLE) AS peer_avg_markup_ratio,
           count(*) AS peer_row_count
    FROM s_provider_lines
    WHERE avg_srvc_smtd_chrg IS NOT NULL AND avg_medcr_alwd_amt > 0 AND rndrg_prvdr_type IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM s_benchmarks
