attempts AS (
    SELECT rndrg_npi, hcpcs_cd,
           bool_or(status = 'succeeded' AND narrative IS NOT NULL) AS ok,
           bool_or(status = 'failed') AS failed
    FROM audit_narratives GROUP BY rndrg_npi, hcpcs_cd
),
memo AS (
    SELECT t.*, coalesce(a.ok, false) AS ok, coalesce(a.failed, false) AS failed,
           NULLIF(concat_ws(' ', t.rndrg_prvdr_first_name, t.rndrg_prvdr_last_org_name), '') AS provider_name
    FROM top_anomalies t LEFT JOIN attempts a USING (rndrg_npi, hcpcs_cd)
),
fields AS (
    SELECT anomaly_rank, 1 AS field_order, 'NPI' AS field, rndrg_npi AS value FROM memo
    UNION ALL SELECT anomaly_rank, 2, 'Provider Name', coalesce(provider_name, 'N/A') FROM memo
    UNION ALL SELECT anomaly_rank, 3, 'Specialty', coalesce(rndrg_prvdr_type, 'N/A') FROM memo
    UNION ALL SELECT anomaly_rank, 4, 'HCPCS', hcpcs_cd FROM memo
    UNION ALL SELECT anomaly_rank, 5, 'Avg Submitted Charge', '$' || format('{:,.2f}', avg_srvc_smtd_chrg) FROM memo
    UNION ALL SELECT anomaly_rank, 6, 'Avg Allowed Amount', '$' || format('{:,.2f}', avg_medcr_alwd_amt) FROM memo
    UNION ALL SELECT anomaly_rank, 7, 'Provider Markup Ratio', format('{:.2f}x', provider_markup_ratio) FROM memo
    UNION ALL SELECT anomaly_rank, 8, 'Peer Group Baseline', format('{:.2f}x', peer_group_markup_baseline) FROM memo
    UNION ALL SELECT anomaly_rank, 9, 'Peer Group Size', format('{:,}', peer_group_row_count) || ' service lines' FROM memo
    UNION ALL SELECT anomaly_rank, 10, 'Elasticity Risk Points', elasticity_risk_points || ' / ' || elasticity_risk_points FROM memo
    UNION ALL SELECT anomaly_rank, 11, 'Narrative Source', CASE WHEN ok THEN 'AI GENERATED' ELSE 'BENCHMARK-BASED' END FROM memo
    UNION ALL SELECT anomaly_rank, 12, 'AI Attempted', CASE WHEN ok OR failed THEN 'Yes' ELSE 'No' END FROM memo
    UNION ALL SELECT anomaly_rank, 13, 'AI Success', CASE WHEN ok THEN 'Yes' ELSE 'No' END FROM memo
)
SELECT anomaly_rank, CAST(field_order AS INTEGER) AS field_order, field,
       regexp_replace(replace(replace(replace(replace(replace(value, '—', '-'), '–', '-'), '’', ''''), '“', '"'), '”', '"'),
                      '[^\x{00}-\x{FF}]', '?', 'g') AS value
FROM fields
