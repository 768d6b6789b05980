checks AS (
    SELECT 'providers_pk_duplicate' AS constraint_name,
           (SELECT count(*) - count(DISTINCT rndrg_npi) - CASE WHEN count(*) FILTER (WHERE rndrg_npi IS NULL) > 0 THEN 1 ELSE 0 END FROM prior_providers) AS violations
    UNION ALL SELECT 'providers_pk_null', (SELECT count(*) FROM prior_providers WHERE rndrg_npi IS NULL)
    UNION ALL SELECT 'fact_npi_null', (SELECT count(*) FROM lines WHERE rndrg_npi IS NULL)
    UNION ALL SELECT 'fact_hcpcs_null', (SELECT count(*) FROM lines WHERE hcpcs_cd IS NULL)
    UNION ALL SELECT 'fact_zip_null', (SELECT count(*) FROM lines WHERE rndrg_prvdr_zip5 IS NULL)
    UNION ALL SELECT 'fact_fk_provider', (SELECT count(*) FROM lines l WHERE NOT EXISTS (SELECT 1 FROM prior_providers p WHERE p.rndrg_npi = l.rndrg_npi))
    UNION ALL SELECT 'fact_fk_procedure', (SELECT count(*) FROM lines l WHERE NOT EXISTS (SELECT 1 FROM dim_procedures p WHERE p.hcpcs_cd = l.hcpcs_cd))
    UNION ALL SELECT 'fact_fk_geography', (SELECT count(*) FROM lines l WHERE NOT EXISTS (SELECT 1 FROM dim_geography g WHERE g.rndrg_prvdr_zip5 = l.rndrg_prvdr_zip5))
    UNION ALL SELECT 'benchmarks_key_duplicate', (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM prior_benchmarks GROUP BY rndrg_prvdr_type, hcpcs_cd))
    UNION ALL SELECT 'benchmarks_type_null', (SELECT count(*) FROM prior_benchmarks WHERE rndrg_prvdr_type IS NULL)
    UNION ALL SELECT 'benchmarks_hcpcs_null', (SELECT count(*) FROM prior_benchmarks WHERE hcpcs_cd IS NULL)
    UNION ALL SELECT 'numeric_tot_benes', (SELECT count(*) FROM numtext WHERE t_benes IS NOT NULL AND NOT regexp_full_match(t_benes, '-?[0-9]+'))
    UNION ALL SELECT 'numeric_tot_srvcs', (SELECT count(*) FROM numtext WHERE t_srvcs IS NOT NULL AND NOT regexp_full_match(t_srvcs, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'))
    UNION ALL SELECT 'numeric_avg_srvc_smtd_chrg', (SELECT count(*) FROM numtext WHERE t_sub IS NOT NULL AND NOT regexp_full_match(t_sub, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'))
    UNION ALL SELECT 'numeric_avg_medcr_alwd_amt', (SELECT count(*) FROM numtext WHERE t_alw IS NOT NULL AND NOT regexp_full_match(t_alw, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'))
    UNION ALL SELECT 'numeric_avg_medcr_pymt_amt', (SELECT count(*) FROM numtext WHERE t_pay IS NOT NULL AND NOT regexp_full_match(t_pay, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'))
)
SELECT constraint_name, CAST(violations AS BIGINT) AS violations FROM checks
