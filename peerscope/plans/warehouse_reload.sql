merged AS (
    SELECT rndrg_npi, rndrg_prvdr_type FROM prior_providers
    UNION ALL
    SELECT d.rndrg_npi, d.rndrg_prvdr_type FROM dim_providers d
    WHERE NOT EXISTS (SELECT 1 FROM prior_providers p WHERE p.rndrg_npi = d.rndrg_npi)
),
groups AS (
    SELECT DISTINCT m.rndrg_prvdr_type, l.hcpcs_cd
    FROM lines l JOIN merged m USING (rndrg_npi)
    WHERE l.avg_srvc_smtd_chrg IS NOT NULL AND l.avg_medcr_alwd_amt > 0
      AND m.rndrg_prvdr_type IS NOT NULL
)
SELECT (SELECT max(value) FILTER (WHERE key = 'state_filters') FROM load_metadata) AS recorded_scope,
       (SELECT count(*) FROM prior_providers) AS providers_before,
       (SELECT count(DISTINCT rndrg_npi) FROM lines l WHERE NOT EXISTS (SELECT 1 FROM prior_providers p WHERE p.rndrg_npi = l.rndrg_npi)) AS providers_added,
       (SELECT count(*) FROM merged) AS providers_after,
       (SELECT count(*) FROM lines) AS facts_written,
       (SELECT count(*) FROM groups) AS benchmark_groups
