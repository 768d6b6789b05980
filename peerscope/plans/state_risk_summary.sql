scored AS (
    SELECT l.rndrg_prvdr_state_abrvtn, l.rndrg_npi,
           CASE WHEN l.avg_srvc_smtd_chrg IS NOT NULL AND l.avg_medcr_alwd_amt > 0
                 AND b.peer_avg_markup_ratio IS NOT NULL AND b.peer_row_count >= 10
                 AND l.avg_srvc_smtd_chrg / l.avg_medcr_alwd_amt > b.peer_avg_markup_ratio * CAST(1.20 AS DOUBLE)
                THEN 1 ELSE 0 END AS markup_hit,
           CASE WHEN s.peer_group_row_count >= 20 AND s.peer_avg_allowed_amt > 0
                     AND (l.avg_medcr_alwd_amt - s.peer_avg_allowed_amt) / s.peer_avg_allowed_amt >= 0.40 THEN 40
                WHEN s.peer_group_row_count >= 20 AND s.peer_avg_allowed_amt > 0
                     AND (l.avg_medcr_alwd_amt - s.peer_avg_allowed_amt) / s.peer_avg_allowed_amt >= 0.25 THEN 20
                ELSE 0 END AS points
    FROM provider_lines l
    LEFT JOIN benchmarks_by_provider b ON b.rndrg_prvdr_type = l.rndrg_prvdr_type AND b.hcpcs_cd = l.hcpcs_cd
    LEFT JOIN peer_stats s ON s.rndrg_prvdr_type = l.rndrg_prvdr_type AND s.hcpcs_cd = l.hcpcs_cd
)
SELECT rndrg_prvdr_state_abrvtn, count(*) AS lines, count(DISTINCT rndrg_npi) AS providers,
       sum(markup_hit) AS markup_lines, count(*) FILTER (WHERE points = 40) AS variance_40_lines,
       count(*) FILTER (WHERE points = 20) AS variance_20_lines
FROM scored GROUP BY rndrg_prvdr_state_abrvtn
