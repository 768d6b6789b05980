SELECT source_table, src_file, rndrg_npi, hcpcs_cd, rndrg_prvdr_state_abrvtn,
       CASE WHEN rndrg_prvdr_state_abrvtn IS NULL OR rndrg_prvdr_state_abrvtn NOT IN ('FL', 'GA') THEN 'out_of_scope'
            WHEN rndrg_npi IS NULL OR hcpcs_cd IS NULL OR rndrg_prvdr_zip5 IS NULL THEN 'missing_key'
            ELSE 'malformed_number' END AS reason
FROM cleaned
WHERE rndrg_prvdr_state_abrvtn IS NULL OR rndrg_prvdr_state_abrvtn NOT IN ('FL', 'GA')
   OR rndrg_npi IS NULL OR hcpcs_cd IS NULL OR rndrg_prvdr_zip5 IS NULL
   OR malformed_count > 0
