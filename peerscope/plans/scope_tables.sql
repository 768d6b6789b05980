-- Shared definitions for the DuckDB statements of each job: both extract layouts resolved
-- to canonical columns, cleaned and scoped to FL, GA, plus the dimensions and benchmarks.
resolved AS (
    SELECT 'provider_service_raw' AS source_table,
           "Rndrng_NPI" AS rndrg_npi, "Rndrng_Prvdr_Last_Org_Name" AS rndrg_prvdr_last_org_name,
           "Rndrng_Prvdr_First_Name" AS rndrg_prvdr_first_name,
           "Rndrng_Prvdr_Crdntls" AS rndrg_prvdr_crdntl, "Rndrng_Prvdr_Type" AS rndrg_prvdr_type,
           "HCPCS_Cd" AS hcpcs_cd, "HCPCS_Desc" AS hcpcs_desc,
           "Rndrng_Prvdr_Zip5" AS rndrg_prvdr_zip5,
           "Rndrng_Prvdr_State_Abrvtn" AS rndrg_prvdr_state_abrvtn,
           "Place_Of_Srvc" AS place_of_srvc, "Tot_Benes" AS tot_benes, "Tot_Srvcs" AS tot_srvcs,
           "Avg_Sbmtd_Chrg" AS avg_srvc_smtd_chrg, "Avg_Mdcr_Alowd_Amt" AS avg_medcr_alwd_amt,
           "Avg_Mdcr_Pymt_Amt" AS avg_medcr_pymt_amt, src_file
    FROM provider_service_raw
    UNION ALL
    SELECT 'provider_service_legacy', rndrng_npi, rndrg_prvdr_last_org_name,
           rndrg_prvdr_first_name, rndrg_prvdr_crdntls, rndrg_prvdr_type, hcpcs_cd,
           CAST(NULL AS VARCHAR), rndrg_prvdr_zip5, rndrg_prvdr_state_abrvtn, place_of_srvc,
           tot_benes, tot_srvcs, avg_srvc_smtd_chrg, avg_medcr_alwd_amt, avg_medcr_pymt_amt,
           src_file
    FROM provider_service_legacy
),
numtext AS (
    SELECT *,
           NULLIF(replace(trim(tot_benes, ' '), ',', ''), '') AS t_benes,
           NULLIF(replace(trim(tot_srvcs, ' '), ',', ''), '') AS t_srvcs,
           NULLIF(replace(trim(avg_srvc_smtd_chrg, ' '), ',', ''), '') AS t_sub,
           NULLIF(replace(trim(avg_medcr_alwd_amt, ' '), ',', ''), '') AS t_alw,
           NULLIF(replace(trim(avg_medcr_pymt_amt, ' '), ',', ''), '') AS t_pay
    FROM resolved
),
cleaned AS (
    SELECT source_table, src_file,
           NULLIF(trim(rndrg_npi, ' '), '') AS rndrg_npi,
           NULLIF(trim(rndrg_prvdr_last_org_name, ' '), '') AS rndrg_prvdr_last_org_name,
           NULLIF(trim(rndrg_prvdr_first_name, ' '), '') AS rndrg_prvdr_first_name,
           NULLIF(trim(rndrg_prvdr_crdntl, ' '), '') AS rndrg_prvdr_crdntl,
           NULLIF(trim(rndrg_prvdr_type, ' '), '') AS rndrg_prvdr_type,
           NULLIF(trim(hcpcs_cd, ' '), '') AS hcpcs_cd,
           NULLIF(trim(hcpcs_desc, ' '), '') AS hcpcs_desc,
           NULLIF(trim(rndrg_prvdr_zip5, ' '), '') AS rndrg_prvdr_zip5,
           upper(NULLIF(trim(rndrg_prvdr_state_abrvtn, ' '), '')) AS rndrg_prvdr_state_abrvtn,
           NULLIF(trim(place_of_srvc, ' '), '') AS place_of_srvc,
           CASE WHEN regexp_full_match(t_benes, '-?[0-9]+') THEN TRY_CAST(t_benes AS INTEGER) END AS tot_benes,
           CASE WHEN regexp_full_match(t_srvcs, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(t_srvcs AS DOUBLE) END AS tot_srvcs,
           CASE WHEN regexp_full_match(t_sub, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(t_sub AS DOUBLE) END AS avg_srvc_smtd_chrg,
           CASE WHEN regexp_full_match(t_alw, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(t_alw AS DOUBLE) END AS avg_medcr_alwd_amt,
           CASE WHEN regexp_full_match(t_pay, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(t_pay AS DOUBLE) END AS avg_medcr_pymt_amt,
           (CASE WHEN t_benes IS NOT NULL AND (NOT regexp_full_match(t_benes, '-?[0-9]+') OR TRY_CAST(t_benes AS INTEGER) IS NULL) THEN 1 ELSE 0 END
            + CASE WHEN t_srvcs IS NOT NULL AND NOT regexp_full_match(t_srvcs, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 1 ELSE 0 END
            + CASE WHEN t_sub IS NOT NULL AND NOT regexp_full_match(t_sub, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 1 ELSE 0 END
            + CASE WHEN t_alw IS NOT NULL AND NOT regexp_full_match(t_alw, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 1 ELSE 0 END
            + CASE WHEN t_pay IS NOT NULL AND NOT regexp_full_match(t_pay, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 1 ELSE 0 END
           ) AS malformed_count
    FROM numtext
),
lines AS (
    SELECT rndrg_npi, rndrg_prvdr_last_org_name, rndrg_prvdr_first_name, rndrg_prvdr_crdntl,
           rndrg_prvdr_type, hcpcs_cd, hcpcs_desc, rndrg_prvdr_zip5, rndrg_prvdr_state_abrvtn,
           place_of_srvc, tot_benes, tot_srvcs, avg_srvc_smtd_chrg, avg_medcr_alwd_amt,
           avg_medcr_pymt_amt, src_file
    FROM cleaned
    WHERE rndrg_prvdr_state_abrvtn IN ('FL', 'GA')
      AND rndrg_npi IS NOT NULL AND hcpcs_cd IS NOT NULL AND rndrg_prvdr_zip5 IS NOT NULL
),
dim_providers AS (
    SELECT rndrg_npi, rndrg_prvdr_last_org_name, rndrg_prvdr_first_name, rndrg_prvdr_crdntl,
           rndrg_prvdr_type
    FROM (SELECT *, row_number() OVER (
                PARTITION BY rndrg_npi
                ORDER BY rndrg_prvdr_last_org_name ASC NULLS LAST,
                         rndrg_prvdr_first_name ASC NULLS LAST,
                         rndrg_prvdr_crdntl ASC NULLS LAST,
                         rndrg_prvdr_type ASC NULLS LAST) AS rn
          FROM lines)
    WHERE rn = 1
),
dim_procedures AS (
    SELECT hcpcs_cd, min(hcpcs_desc) AS hcpcs_desc FROM lines GROUP BY hcpcs_cd
),
dim_geography AS (
    SELECT rndrg_prvdr_zip5, min(rndrg_prvdr_state_abrvtn) AS rndrg_prvdr_state_abrvtn
    FROM lines GROUP BY rndrg_prvdr_zip5
),
provider_lines AS (
    SELECT l.rndrg_npi, p.rndrg_prvdr_last_org_name, p.rndrg_prvdr_first_name,
           p.rndrg_prvdr_crdntl, p.rndrg_prvdr_type, l.hcpcs_cd, l.hcpcs_desc,
           l.rndrg_prvdr_zip5, l.rndrg_prvdr_state_abrvtn, l.place_of_srvc, l.tot_benes,
           l.tot_srvcs, l.avg_srvc_smtd_chrg, l.avg_medcr_alwd_amt, l.avg_medcr_pymt_amt
    FROM lines l JOIN dim_providers p USING (rndrg_npi)
),
benchmarks_by_provider AS (
    SELECT rndrg_prvdr_type, hcpcs_cd,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_srvc_smtd_chrg AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_submitted_charge,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_medcr_alwd_amt AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_allowed_amt,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_medcr_pymt_amt AS DECIMAL(28,10))) AS DOUBLE) / NULLIF(count(avg_medcr_pymt_amt), 0) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS peer_avg_payment_amt,
           CAST(round(CAST(CAST(CAST(sum(CAST(avg_srvc_smtd_chrg / avg_medcr_alwd_amt AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 6) AS DOUBLE) AS peer_avg_markup_ratio,
           count(*) AS peer_row_count
    FROM provider_lines
    WHERE avg_srvc_smtd_chrg IS NOT NULL AND avg_medcr_alwd_amt > 0 AND rndrg_prvdr_type IS NOT NULL
    GROUP BY rndrg_prvdr_type, hcpcs_cd
),
markup_anomalies AS (
    SELECT l.rndrg_npi, l.rndrg_prvdr_last_org_name, l.rndrg_prvdr_first_name,
           l.rndrg_prvdr_type, l.hcpcs_cd, l.avg_srvc_smtd_chrg, l.avg_medcr_alwd_amt,
           CAST(round(CAST(CAST(l.avg_srvc_smtd_chrg / l.avg_medcr_alwd_amt AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS provider_markup_ratio,
           CAST(round(CAST(CAST(b.peer_avg_markup_ratio AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS peer_group_markup_baseline,
           b.peer_row_count AS peer_group_row_count,
           35 AS elasticity_risk_points
    FROM provider_lines l
    JOIN benchmarks_by_provider b
      ON b.rndrg_prvdr_type = l.rndrg_prvdr_type AND b.hcpcs_cd = l.hcpcs_cd
    WHERE l.avg_srvc_smtd_chrg IS NOT NULL AND l.avg_medcr_alwd_amt > 0
      AND b.peer_avg_markup_ratio IS NOT NULL AND b.peer_row_count >= 10
      AND l.avg_srvc_smtd_chrg / l.avg_medcr_alwd_amt > b.peer_avg_markup_ratio * CAST(1.20 AS DOUBLE)
),
em_mix AS (
    SELECT rndrg_npi,
           coalesce(CAST(sum(CASE WHEN hcpcs_cd = '99215' THEN CAST(tot_srvcs AS DECIMAL(28,10)) END) AS DOUBLE), 0.0) AS volume_level_5,
           CAST(sum(CAST(tot_srvcs AS DECIMAL(28,10))) AS DOUBLE) AS total_em_volume
    FROM lines
    WHERE hcpcs_cd IN ('99211', '99212', '99213', '99214', '99215')
    GROUP BY rndrg_npi
),
em_upcoding AS (
    SELECT m.rndrg_npi, p.rndrg_prvdr_last_org_name, p.rndrg_prvdr_first_name,
           p.rndrg_prvdr_type, m.volume_level_5, m.total_em_volume,
           CAST(round(CAST(CAST(m.volume_level_5 / m.total_em_volume * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS level_5_utilization_share,
           30 AS upcoding_risk_points
    FROM em_mix m JOIN dim_providers p USING (rndrg_npi)
    WHERE m.total_em_volume > 0 AND m.total_em_volume >= 50
      AND m.volume_level_5 / m.total_em_volume > 0.5
),
peer_stats AS (
    SELECT rndrg_prvdr_type, hcpcs_cd,
           CAST(sum(CAST(avg_medcr_alwd_amt AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS peer_avg_allowed_amt,
           CAST(sum(CAST(avg_medcr_pymt_amt AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS peer_avg_payment_amt,
           CAST(sum(CAST(tot_srvcs AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS peer_avg_services,
           count(*) AS peer_group_row_count
    FROM provider_lines
    WHERE avg_medcr_alwd_amt IS NOT NULL AND avg_medcr_pymt_amt IS NOT NULL AND tot_srvcs IS NOT NULL
    GROUP BY rndrg_prvdr_type, hcpcs_cd
),
peer_variance AS (
    SELECT l.rndrg_npi, l.rndrg_prvdr_last_org_name, l.rndrg_prvdr_first_name,
           l.rndrg_prvdr_type, l.hcpcs_cd, d.hcpcs_desc, l.place_of_srvc, l.tot_srvcs,
           l.avg_medcr_alwd_amt, l.avg_medcr_pymt_amt, s.peer_avg_allowed_amt,
           s.peer_avg_payment_amt, s.peer_avg_services, s.peer_group_row_count,
           CAST(round(CAST(CAST(l.avg_medcr_alwd_amt - s.peer_avg_allowed_amt AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS allowed_amt_delta_vs_peer,
           CAST(round(CAST(CAST(l.avg_medcr_pymt_amt - s.peer_avg_payment_amt AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS payment_amt_delta_vs_peer,
           CASE WHEN s.peer_avg_allowed_amt <> 0 THEN CAST(round(CAST(CAST((l.avg_medcr_alwd_amt - s.peer_avg_allowed_amt) / s.peer_avg_allowed_amt * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END AS allowed_amt_pct_vs_peer,
           CASE WHEN s.peer_avg_payment_amt <> 0 THEN CAST(round(CAST(CAST((l.avg_medcr_pymt_amt - s.peer_avg_payment_amt) / s.peer_avg_payment_amt * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END AS payment_amt_pct_vs_peer,
           CASE WHEN s.peer_group_row_count >= 20 AND s.peer_avg_allowed_amt > 0
                     AND (l.avg_medcr_alwd_amt - s.peer_avg_allowed_amt) / s.peer_avg_allowed_amt >= 0.40 THEN 40
                WHEN s.peer_group_row_count >= 20 AND s.peer_avg_allowed_amt > 0
                     AND (l.avg_medcr_alwd_amt - s.peer_avg_allowed_amt) / s.peer_avg_allowed_amt >= 0.25 THEN 20
                ELSE 0 END AS benchmark_variance_risk_points
    FROM provider_lines l
    JOIN dim_procedures d ON d.hcpcs_cd = l.hcpcs_cd
    JOIN peer_stats s ON s.rndrg_prvdr_type = l.rndrg_prvdr_type AND s.hcpcs_cd = l.hcpcs_cd
),
ranked_markup_anomalies AS (
    SELECT row_number() OVER (ORDER BY provider_markup_ratio DESC, rndrg_npi ASC NULLS LAST,
                                       hcpcs_cd ASC NULLS LAST, avg_srvc_smtd_chrg ASC NULLS LAST,
                                       avg_medcr_alwd_amt ASC NULLS LAST) AS anomaly_rank, *
    FROM markup_anomalies
),
top_anomalies AS (
    SELECT anomaly_rank, count(*) OVER () AS anomaly_total, * EXCLUDE (anomaly_rank)
    FROM ranked_markup_anomalies WHERE anomaly_rank <= 10
)
