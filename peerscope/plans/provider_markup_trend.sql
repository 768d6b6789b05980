per_file AS (
    SELECT l.rndrg_npi, l.hcpcs_cd, l.src_file, count(*) AS lines,
           CAST(round(CAST(CAST(CAST(sum(CAST(l.avg_srvc_smtd_chrg / l.avg_medcr_alwd_amt AS DECIMAL(28,10))) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 6) AS DOUBLE) AS mean_markup_ratio
    FROM lines l
    WHERE l.avg_srvc_smtd_chrg IS NOT NULL AND l.avg_medcr_alwd_amt > 0
    GROUP BY ALL
),
dated AS (
    SELECT p.*, f.received_at FROM per_file p
    LEFT JOIN (SELECT DISTINCT file_path, received_at FROM landing_files) f ON f.file_path = p.src_file
)
SELECT rndrg_npi, hcpcs_cd, src_file, received_at,
       CAST(row_number() OVER w AS INTEGER) AS delivery_seq, lines, mean_markup_ratio,
       lag(mean_markup_ratio) OVER w AS previous_markup_ratio,
       mean_markup_ratio - lag(mean_markup_ratio) OVER w AS markup_change
FROM dated
WINDOW w AS (PARTITION BY rndrg_npi, hcpcs_cd ORDER BY received_at ASC NULLS FIRST, src_file ASC)
