SELECT rndrg_prvdr_type, count(*) AS cnt FROM prior_providers
WHERE rndrg_prvdr_type IS NOT NULL GROUP BY rndrg_prvdr_type
