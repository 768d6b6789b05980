pairs AS (
    SELECT rndrg_npi, hcpcs_cd, min(anomaly_rank) AS anomaly_rank, count(*) AS anomaly_lines
    FROM ranked_markup_anomalies GROUP BY rndrg_npi, hcpcs_cd
),
tried AS (
    SELECT *, count(*) OVER pair AS attempts,
           max(CASE WHEN status = 'succeeded' AND narrative IS NOT NULL THEN 1 ELSE 0 END) OVER pair AS usable,
           row_number() OVER (PARTITION BY rndrg_npi, hcpcs_cd ORDER BY created_at DESC, narrative_id DESC) AS latest
    FROM audit_narratives WINDOW pair AS (PARTITION BY rndrg_npi, hcpcs_cd)
)
SELECT p.rndrg_npi, p.hcpcs_cd, p.anomaly_rank, p.anomaly_lines,
       coalesce(t.attempts, 0) AS attempts, t.status AS last_status
FROM pairs p LEFT JOIN tried t ON t.rndrg_npi = p.rndrg_npi AND t.hcpcs_cd = p.hcpcs_cd AND t.latest = 1
WHERE coalesce(t.usable, 0) = 0
