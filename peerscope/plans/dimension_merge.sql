SELECT rndrg_npi, rndrg_prvdr_last_org_name, rndrg_prvdr_first_name, rndrg_prvdr_crdntl,
       rndrg_prvdr_type FROM prior_providers
UNION ALL
SELECT * FROM dim_providers d
WHERE NOT EXISTS (SELECT 1 FROM prior_providers p WHERE p.rndrg_npi = d.rndrg_npi)
