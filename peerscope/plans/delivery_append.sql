stored_files AS (
    SELECT DISTINCT src_file FROM (
        SELECT src_file, src_received_at FROM provider_service_raw
        UNION ALL SELECT src_file, src_received_at FROM provider_service_legacy)
    WHERE src_received_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
),
dated AS (SELECT *, src_file NOT IN (SELECT src_file FROM stored_files) AS is_new FROM lines),
-- Stored lines decide a provider's attributes; new ones only where there are no stored lines.
merged AS (
    SELECT rndrg_npi, rndrg_prvdr_type
    FROM (SELECT *, row_number() OVER (
                PARTITION BY rndrg_npi
                ORDER BY is_new, rndrg_prvdr_last_org_name ASC NULLS LAST,
                rndrg_prvdr_first_name ASC NULLS LAST,
                rndrg_prvdr_crdntl ASC NULLS LAST,
                rndrg_prvdr_type ASC NULLS LAST) AS rn
          FROM dated)
    WHERE rn = 1
),
all_lines AS (
    SELECT d.* EXCLUDE (rndrg_prvdr_type), m.rndrg_prvdr_type FROM dated d JOIN merged m USING (rndrg_npi)
)
SELECT rndrg_prvdr_type, hcpcs_cd,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_srvc_smtd_chrg AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_submitted_charge,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_medcr_alwd_amt AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_allowed_amt,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_medcr_pymt_amt AS DECIMAL(28,10))) AS DOUBLE) / NULLIF(count(avg_medcr_pymt_amt), 0) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_payment_amt,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_srvc_smtd_chrg / avg_medcr_alwd_amt AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 6) AS DOUBLE) AS peer_avg_markup_ratio,
           count(*) AS peer_row_count,
           count(*) FILTER (WHERE is_new) AS added_lines
    FROM all_lines
    WHERE avg_srvc_smtd_chrg IS NOT NULL AND avg_medcr_alwd_amt > 0 AND rndrg_prvdr_type IS NOT NULL
    GROUP BY rndrg_prvdr_type, hcpcs_cd
