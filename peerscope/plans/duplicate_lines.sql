SELECT rndrg_npi, rndrg_prvdr_last_org_name, rndrg_prvdr_first_name, rndrg_prvdr_crdntl,
       rndrg_prvdr_type, hcpcs_cd, hcpcs_desc, rndrg_prvdr_zip5, rndrg_prvdr_state_abrvtn,
       place_of_srvc, tot_benes, tot_srvcs, avg_srvc_smtd_chrg, avg_medcr_alwd_amt,
       avg_medcr_pymt_amt, count(*) AS copies
FROM lines GROUP BY ALL HAVING count(*) >= 2
