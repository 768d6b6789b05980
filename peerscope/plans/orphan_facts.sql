SELECT rndrg_npi, hcpcs_cd, rndrg_prvdr_zip5, place_of_srvc, tot_benes, tot_srvcs,
       avg_srvc_smtd_chrg, avg_medcr_alwd_amt, avg_medcr_pymt_amt
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM prior_providers p WHERE p.rndrg_npi = l.rndrg_npi)
