SELECT * FROM markup_anomalies m
WHERE NOT EXISTS (SELECT 1 FROM prior_benchmarks b
                  WHERE b.rndrg_prvdr_type = m.rndrg_prvdr_type AND b.hcpcs_cd = m.hcpcs_cd)
