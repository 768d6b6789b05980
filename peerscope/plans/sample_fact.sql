first_fact AS (
    SELECT * FROM lines
    ORDER BY rndrg_npi NULLS LAST, hcpcs_cd NULLS LAST, rndrg_prvdr_zip5 NULLS LAST,
             place_of_srvc NULLS LAST, tot_benes NULLS LAST, tot_srvcs NULLS LAST,
             avg_srvc_smtd_chrg NULLS LAST, avg_medcr_alwd_amt NULLS LAST,
             avg_medcr_pymt_amt NULLS LAST
    LIMIT 1
)
SELECT 1 AS ordinal, 'rndrg_npi' AS column_name, rndrg_npi AS value FROM first_fact
UNION ALL SELECT 2, 'hcpcs_cd', hcpcs_cd FROM first_fact
UNION ALL SELECT 3, 'rndrg_prvdr_zip5', rndrg_prvdr_zip5 FROM first_fact
UNION ALL SELECT 4, 'place_of_srvc', place_of_srvc FROM first_fact
UNION ALL SELECT 5, 'tot_benes', CAST(tot_benes AS VARCHAR) FROM first_fact
UNION ALL SELECT 6, 'tot_srvcs', CAST(tot_srvcs AS VARCHAR) FROM first_fact
UNION ALL SELECT 7, 'avg_srvc_smtd_chrg', CAST(avg_srvc_smtd_chrg AS VARCHAR) FROM first_fact
UNION ALL SELECT 8, 'avg_medcr_alwd_amt', CAST(avg_medcr_alwd_amt AS VARCHAR) FROM first_fact
UNION ALL SELECT 9, 'avg_medcr_pymt_amt', CAST(avg_medcr_pymt_amt AS VARCHAR) FROM first_fact
